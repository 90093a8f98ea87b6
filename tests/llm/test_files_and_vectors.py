"""Token files, archives, packing, search and trees against plain computations; all rows are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atelier.llm import boosted_trees, packing, sequence_files, vector_search, web_archives, whole_vectors
from atelier.llm.token_ids import Encoder


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TEXTS = [
    "Plain words, twice: plain words.", "a  b", " a", "a ", "\n\n a \n b", "it's they'll x' 's don't  's\t x", "", None, " \n", "x\r\ny",
    "<|endoftext|> hi", "é è  ü ½ １２3", "w***! (a)", "tail\n", "\nhead", "日本語 テスト", "🙂🙂 ok", "a b  c", "word " * 3000,
]


def test_cached_encoding_equals_the_tokenizer(vocabulary):
    encoder, plain = Encoder(vocabulary), Tokenizer.from_file(vocabulary)
    for text in TEXTS:
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), dtype=encoder.dtype).tolist() == expected


def test_token_files_round_trip(spark, vocabulary):
    rows = list(enumerate(TEXTS))
    documents = spark.createDataFrame([*rows, (3, TEXTS[3])], "doc_id long, text string").repartition(3)
    encoder, at, expected = Encoder(vocabulary), 0, []
    for i, text in sorted([*rows, (3, TEXTS[3])], key=lambda r: r[0]):
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, sequence_files.sequence_digests(documents, vocabulary).collect())) == sorted(expected)
    index = sequence_files.write_sequences(documents, vocabulary)
    some = sequence_files.read_sequences(index.where("doc_id IN (0, 9)")).collect()
    assert sorted(r["doc_id"] for r in some) == [0, 9]


def test_damaged_records_are_refused():
    whole = sequence_files.frame(b"some ids")
    assert sequence_files.unframe(whole) == b"some ids"
    for place in range(len(whole)):
        damaged = bytearray(whole)
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            sequence_files.unframe(bytes(damaged))


def test_archives_round_trip(spark):
    rows = [(1, "http://a/ b", "<p>é</p>"), (2, None, None), (3, "http://c", ""), (4, "http://d", "<p>é</p>"), (5, "http://e", "\r\n\r\nx" * 50_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, file string")
    found = {r["page_id"]: r for r in web_archives.archive_pages(pages).collect()}
    last = {h or "": i for i, _, h in rows}
    for i, _, html in rows:
        payload, r = (html or "").encode(), found[i]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if last[html or ""] == i else ("revisit", last[html or ""]))


def test_every_record_becomes_a_member(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "text " * i) for i in range(20)], "page_id long, url string, html string")
    files = web_archives.write_archives(pages.coalesce(1), "2026-12-01T00:00:00Z")
    index = web_archives.normalise_archives(files).orderBy("offset").collect()
    assert len(index) == 20
    with open(index[0]["file"].removeprefix("file:"), "rb") as file:
        data = file.read()
    with open(files.first()["file"].removeprefix("file:"), "rb") as file:
        assert gzip.decompress(data) == gzip.decompress(file.read())
    one = gzip.decompress(data[index[7]["offset"] : index[7]["offset"] + index[7]["length"]])
    assert one.startswith(b"WARC/1.1\r\n") and index[7]["record_id"].encode() in one


def test_archives_end_at_their_size(spark):
    pages = spark.createDataFrame([(i, None, "text " * 100) for i in range(20)], "page_id long, url string, html string")
    files = web_archives.write_archives(pages.coalesce(1), "2026-12-01T00:00:00Z", 10_000, max_bytes=2_000)
    index = web_archives.normalise_archives(files).collect()
    assert files.count() == len({r["file"] for r in index}) == 7
    assert sorted(r["page_id"] for r in web_archives.read_records(spark.createDataFrame(index)).collect()) == list(range(20))
    assert web_archives.write_archives(pages.limit(0), "2026-12-01T00:00:00Z").count() == 0


def test_boundaries_are_the_best_of_all():
    rng = np.random.default_rng(0)
    for _ in range(40):
        lengths = np.sort(rng.choice(np.arange(1, 60), rng.integers(1, 9), replace=False))
        counts = rng.integers(1, 20, len(lengths))
        k = int(rng.integers(1, 5))

        def padded(bounds):
            return sum(c * min(b for b in bounds if b >= x) for x, c in zip(lengths, counts))

        found = packing.best_boundaries(lengths, counts, k)
        every = itertools.combinations(lengths[:-1], min(k, len(lengths)) - 1)
        assert len(found) <= k and padded(found) == min(padded([*b, lengths[-1]]) for b in every)


def test_every_token_is_packed_once(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([0, None, 3, 17, 50, 101, 1000])) for i in range(300)] + [(1, 17), (None, 5)]
    found = packing.pack_sequences(spark.createDataFrame(rows, "doc_id long, n_tokens long"), 100, 3, 400).collect()
    assert sum(r["n_tokens"] for r in found) == sum(n or 0 for _, n in rows)
    assert all(0 < r["n_tokens"] <= r["padded_length"] <= 100 for r in found)
    places = {(r["batch_id"], r["slot"]) for r in found}
    assert len(places) == len(found) and all((r["slot"] + 1) * r["padded_length"] <= 400 for r in found)


def test_search_equals_all_inner_products(spark):
    rng = random.Random(6)
    vectors = [[rng.choice([0.0, 0.0, -0.3, 0.2, 0.21, 0.9]) for _ in range(8)] for _ in range(200)]
    odd = [(300, None), (320, [float("nan")] * 8), (340, [None] * 8), (360, [float("inf")] * 8)]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    table = table.select("vec_id", whole_vectors.quantised(F.col("embedding"), 64).alias("vector"))
    found = vector_search.search(table, F.col("vec_id") % 20 == 0, k=7).collect()
    whole = np.floor(64 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 200, 20):
        ranked = sorted((-int(whole[q] @ whole[v]), v) for v in range(200) if v != q)[:7]
        expected += [(q, rank, v, -s) for rank, (s, v) in enumerate(ranked, 1)]
    assert sorted(map(tuple, found)) == expected


def test_trees_fit_and_respect_constraints():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rng.random(3000) < 0.1)).astype(float)
    trees = boosted_trees.fit_trees(rows, labels, np.array([1, -1, 0]))
    assert ((trees.probability(rows) > 0.5) == (rows[:, 0] > 0.5)).mean() > 0.97
    for feature, sign in ((0, 1), (1, -1)):
        line = np.repeat(rng.random((50, 1, 3)), 40, axis=1)
        line[:, :, feature] = np.linspace(0, 1, 40)
        p = trees.probability(line.reshape(-1, 3)).reshape(50, 40)
        assert (sign * np.diff(p, axis=1) >= -1e-12).all()
