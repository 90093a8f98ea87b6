"""Vector codes, clusters and exact duplicates against plain computations; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from atelier.llm.centroids import Simplex, cluster_vectors, may_be_nearest, nearest
from atelier.llm.exact_duplicates import exact_duplicates, repeated_fingerprints
from atelier.llm.quotient_filters import QuotientFilter, merge
from atelier.llm.vector_codes import encode_vectors, nearest_entries
from atelier.llm.vector_search import search
from atelier.llm.whole_vectors import LARGEST, quantised


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def squared(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest_of(vector, entries) -> tuple[int, int]:
    distance, which = min((squared(vector, e), i) for i, e in enumerate(entries))
    return which, distance


def moved(entries, vectors, which) -> list:
    out = []
    for i, old in enumerate(entries):
        own = [v for v, w in zip(vectors, which) if w == i]
        out.append([sum(x) // len(own) for x in zip(*own)] if own else old)
    return out


def some_vectors(width: int, n: int = 120) -> list[tuple[int, list[int]]]:
    rng = random.Random(width)
    rows = [(i, [rng.choice([-40, -3, 0, 1, 2, 900]) for _ in range(width)]) for i in range(n)]
    return [*rows, rows[5], rows[5], (n, rows[7][1]), (n + 1, [10**11] * width)]


def test_components_are_rounded_down_and_odd_vectors_left_out(spark):
    rows = [[0.5, -0.3], [1e8, 3e38], None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0], []]
    table = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i long, v array<float>")
    found = [r["q"] for r in table.orderBy("i").select(quantised(F.col("v"), 64).alias("q")).collect()]
    assert found == [[32, -20], [6_400_000_000, LARGEST], None, None, None, None, []]


def test_clusters_equal_plain_rounds(spark):
    rows = some_vectors(6)
    table = spark.createDataFrame([(*r, "x") for r in [*rows, (900, None), (901, [1, 2])]], "vec_id long, vector array<long>, cluster string")
    ordered = sorted(rows, key=lambda r: (sha256(f"3:{r[0]}"), r[1]))
    vectors, centroids = [v for _, v in rows], [v for _, v in ordered[:5]]
    for _ in range(4):
        centroids = moved(centroids, vectors, [nearest_of(v, centroids)[0] for v in vectors])
    found = [(i, *nearest_of(v, centroids)) for i, v in rows]
    of_cluster = {c: min(LARGEST, sum(min(d, LARGEST) for _, w, d in found if w == c)) for c in range(5)}
    total = min(LARGEST, sum(min(d, LARGEST) for _, _, d in found))
    expected = [(i, c, min(d, LARGEST), of_cluster[c], total, sha256(",".join(map(str, centroids[c])))) for i, c, d in found]
    clustered = cluster_vectors(table.repartition(3), width=6, clusters=5, rounds=4)
    assert sorted(map(tuple, clustered.collect())) == sorted(expected)


def test_bounds_never_rule_out_the_nearest():
    rng = np.random.default_rng(3)
    for width, spread in ((3, 4), (12, 1000), (12, 10**7)):
        vectors, centroids = rng.integers(-spread, spread, (400, width)), rng.integers(-spread, spread, (9, width))
        vectors[:50] = centroids[rng.integers(0, 9, 50)]
        simplex = Simplex(np.concatenate((centroids[:6], centroids[:2], vectors[:4])))
        places = simplex.places(vectors).astype(np.float32).astype(float)
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        possible = may_be_nearest(places, simplex.places(centroids))
        assert possible[distances == distances.min(axis=1, keepdims=True)].all()
        which, best = nearest(vectors, places, centroids, simplex)
        assert (which == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


@pytest.mark.parametrize("width", [8, 7])
def test_codes_equal_plain_rounds(spark, width):
    rows = [(i, v, i % 3 or None) for i, v in some_vectors(width)]
    odd = [(900, None, 1), (901, [1, 2], 1)]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *odd]], "vec_id long, vector array<long>, label int, code string")
    cuts = [width * i // 4 for i in range(5)]
    ordered, found, books = sorted(rows, key=lambda r: r[:2]), [], []
    for a, b in zip(cuts, cuts[1:]):
        parts, entries = [v[a:b] for _, v, _ in rows], [v[a:b] for _, v, _ in ordered[:9]]
        for _ in range(3):
            entries = moved(entries, parts, [nearest_of(p, entries)[0] for p in parts])
        found.append([nearest_of(p, entries) for p in parts])
        books.append(entries)
    errors = [min(LARGEST, sum(part[i][1] for part in found)) for i in range(len(rows))]
    label_errors = {x: min(LARGEST, sum(e for e, r in zip(errors, rows) if r[2] == x)) for x in (None, 1, 2)}
    checksum = sha256(",".join(str(x) for book in books for entry in book for x in entry))
    expected = [
        (r[0], "".join(f"{part[i][0]:02x}" for part in found), errors[i], label_errors[r[2]], checksum) for i, r in enumerate(rows)
    ]
    assert sorted(map(tuple, encode_vectors(table.repartition(3), entries=9, rounds=3).collect())) == sorted(expected)


def test_the_trie_finds_the_nearest_entries_across_strips():
    rng = np.random.default_rng(5)
    parts = np.unique(rng.integers(-4, 5, (6000, 5)), axis=0)
    entries = rng.integers(-4, 5, (40, 5))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    which, best = nearest_entries(parts, entries)
    assert (which == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_filters_of_any_size_merge_exactly():
    rng = np.random.default_rng(8)
    values = rng.choice(rng.integers(0, 2**64, 500, dtype=np.uint64), 3000)
    values[:3] = 0, 2**64 - 1, 2**64 - 1
    cuts = [0, 0, 1, 4, 90, 3000]
    whole = merge([QuotientFilter.build(values[a:b], 64) for a, b in zip(cuts, cuts[1:])])
    expected, counts = np.unique(values, return_counts=True)
    assert (whole.fingerprints() == expected).all() and (whole.counts == counts).all()


def test_repeated_fingerprints_are_found_in_every_slice(spark, monkeypatch):
    monkeypatch.setattr("atelier.llm.exact_duplicates.SLICE", 16)
    rng = random.Random(1)
    values = [rng.randrange(-(2**63), 2**63) for _ in range(300)]
    values += [v for v in values[:40] for _ in range(rng.randrange(1, 4))] + [-1, -1, 0]
    found = repeated_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(5)).collect()
    assert sorted(map(tuple, found)) == sorted((v, values.count(v)) for v in set(values) if values.count(v) > 1)


def test_equal_texts_share_a_group(spark):
    texts = ["a b", "a  b", "a\t\r\nb", "a b ", " a b", "", None, "é", "é", "a b", "long text " * 20_000, "long  text " * 20_000, "one"]
    rows = [(i + 1, t) for i, t in enumerate(texts)] + [(1, "a b"), (20, "é"), (None, "é"), (None, "two")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, keep_id string").repartition(4)

    def plain(text):
        return re.sub("[\x20\x09-\x0d]+", " ", text or "")

    expected = []
    for i, text in rows:
        same = [j for j, other in rows if plain(other) == plain(text)]
        first = min((j for j in same if j is not None), default=None)
        expected.append((i, first, len(same), i == first, sha256(plain(text))))
    assert sorted(map(tuple, exact_duplicates(table).collect()), key=str) == sorted(expected, key=str)


def test_empty_tables_give_no_rows(spark):
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>, label int")
    assert cluster_vectors(vectors, width=4).collect() == []
    assert encode_vectors(vectors).collect() == []
    assert search(vectors, F.col("vec_id") % 20 == 0).collect() == []
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_search_takes_repeated_rows_and_large_numbers(spark):
    rows = [(0, [10**12, 1]), (0, [10**12, 1]), (1, [5, 5]), (2, [10**12, 0]), (2, [10**12, 0]), (3, [-(10**12), 0]), (4, [5, 6])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = search(table, F.col("vec_id") == 0, k=4).orderBy("rank").collect()
    expected = [(0, 1, 2, LARGEST), (0, 2, 4, 5 * 10**12 + 6), (0, 3, 1, 5 * 10**12 + 5), (0, 4, 3, -LARGEST - 1)]
    assert list(map(tuple, found)) == expected
