"""Operators on documents against brute force over small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from atelier.llm.language_id import SLOTS, UNKNOWN, _piece_hashes, build_model, fit_languages, identify_languages, predict_languages, text_likelihoods
from atelier.llm.near_duplicates import drop_near_duplicates, near_duplicates
from atelier.llm.quality_rules import judge_documents, keep_good_documents
from atelier.llm.repeated_passages import describe_repeated_passages, remove_repeated_passages
from atelier.llm.source_mix import mix_sources, source_targets, take_mix
from atelier.llm.textscan import Texts
from atelier.llm.toxicity import fit_toxicity, judge_toxicity, maximal_segments, score_toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string, share string, text_a string"


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(words)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, shared passages, odd white space, empty, null and very long texts."""
    rng = random.Random(7)
    base, passage = prose(rng, 300), prose(rng, 60)
    texts = [" ".join(base), " ".join(base).upper(), "\n".join(base), None, "", " \t\n", "one", "one two", "One TWO"]
    for i in range(30):
        near = list(base)
        for place in rng.sample(range(300), i % 12):
            near[place] = f"changed{i}"
        texts.append(" ".join(near))
    for _ in range(20):
        own = prose(rng, rng.randint(1, 200))
        texts.append(" ".join(own[:50] + passage + own[50:]))
    texts += [" ".join(["same"] * 200), " ".join(["same"] * 90), " ".join(prose(rng, 30_000)), "é ü " * 60]
    rows = [(i, t, "en", ["a", "b", None][i % 3], "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), dict(enumerate(texts))


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(corpus):
    documents, texts = corpus
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = dict.fromkeys(texts)
    parent = {i: i for i in parent}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in texts:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = {r["doc_id"]: r for r in near_duplicates(documents).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == {i: root(i) for i in texts}
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (root(i) == i) for i, r in found.items())
    kept = drop_near_duplicates(documents.unionByName(documents))
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({root(i) for i in texts})


@pytest.mark.parametrize("parts, rows", [(1, 1 << 19), (40, 1 << 19), (1, 1000)])
def test_variants_of_one_original_stay_together(spark, monkeypatch, parts, rows):
    """Each variant is near the original only, which is neither the first document nor has copies."""
    monkeypatch.setattr("atelier.llm.near_duplicates.PART_ROWS", rows)
    rng = random.Random(11)
    original = prose(rng, 300)
    texts = {700: " ".join(original)}
    for i in range(1500):
        words = list(original)
        for place in rng.sample(range(5, 295, 5), 8):
            words[place] = f"changed{i}"
        texts[i if i < 700 else i + 1] = " ".join(words)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    settings = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = near_duplicates(documents).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 1501
    assert {r["component_id"] for r in found} == {0}


def cut(texts, window=35):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(window)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_repeated_passages_equal_window_counts(corpus):
    documents, texts = corpus
    expected = cut(texts)
    for r in describe_repeated_passages(documents).collect():
        n, gone, kept = expected[r["doc_id"]]
        assert (r["n_words"], r["n_removed"]) == (n, gone)
        assert r["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    removed = remove_repeated_passages(documents)
    assert removed.columns == documents.columns
    for r in removed.collect():
        n, gone, kept = expected[r["doc_id"]]
        assert r["text"] == (kept if gone else texts[r["doc_id"]])


def test_a_repeated_row_is_another_place(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(1, text), (1, text), (None, "w1 w2")], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in describe_repeated_passages(rows).collect()) == [0, 40, 40]


def test_statistics_equal_plain_counts(spark, corpus):
    documents, texts = corpus
    more = {100: "a b c a b c\n a|b \n\n a|b \na|b", 101: "x\n\nx\n \ny $5 #1 é%"}
    extra = spark.createDataFrame([(i, t, *[None] * 5) for i, t in more.items()], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in judge_documents(documents.unionByName(extra), labels).collect():
        text = (texts | more)[r["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        triples = list(zip(words, words[1:], words[2:]))
        seen = Counter(triples)
        repeated = {k + j for k, t in enumerate(triples) if seen[t] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert r["kept"] == (not r["base_failed"])


def test_quality_trees_tell_junk_from_prose(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        words = prose(rng, 80)
        rows.append((i, " ".join(w + "***" * (i % 2) for w in words), i))
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality long")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    kept = keep_good_documents(documents, labels)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 400, 2))


def test_targets_fill_up_by_weight(spark):
    sizes = spark.createDataFrame([(1, "a", 10), (2, "b", 400), (3, None, 590)], "doc_id long, source string, size long")
    targets = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # "a" has weight 5 but stops at 3 times its size; the rest is shared 2 to 1.
    assert targets["a"] == 30
    assert targets["b"] == pytest.approx(970 * 2 / 3) and targets[None] == pytest.approx(970 / 3)


def test_mix_comes_near_its_targets_and_repeats(corpus):
    documents, texts = corpus
    first, second = (sorted(mix_sources(documents).collect(), key=lambda r: r["doc_id"]) for _ in range(2))
    assert first == second and len(first) == len(texts)
    for source in ("a", "b", None):
        rows = [r for r in first if r["source"] == source]
        assert all(r["taken"] == r["copies"] * r["size"] <= 3 * r["size"] for r in rows)
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= max(r["size"] for r in rows) / 2
    assert take_mix(documents).count() == sum(r["copies"] for r in first)


def test_maximal_segments_equal_their_definition():
    def plain(scores, at=0):
        """The highest-scoring shortest segment, then the same to its left and right."""
        sums = [(sum(scores[i:j]), -(j - i), -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        total, _, _, i, j = max(sums)
        return plain(scores[:i], at) + [(at + i, at + j, total)] + plain(scores[j:], at + j)

    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-3, -2, -1, 1, 2, 4]) + rng.random() / 64 for _ in range(rng.randint(1, 14))]
        total = np.concatenate(([0.0], np.cumsum(scores)))
        positive = [i for i, s in enumerate(scores) if s > 0]
        found = maximal_segments([total[i] for i in positive], [total[i + 1] for i in positive])
        found = [(positive[a], positive[b] + 1, pytest.approx(s)) for a, b, s in found]
        assert found == plain(scores)


def test_toxic_words_are_learned_and_found(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = prose(rng, 100)
        if i % 4 == 0:
            words[40:46] = ["badword", "x", "vileness", "y", "badword", "vile" + rng.choice("abc")]
        rows.append((i, " ".join(words)))
    documents = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in score_toxicity(documents, fit_toxicity(documents, labels)).collect()}
    held_out = range(400, 600)
    assert sum(scored[i]["predicted"] == (i % 4 == 0) for i in held_out) >= 196
    assert scored[1000]["predicted"] == scored[1001]["predicted"] == 0
    passage = scored[400]["passages"][0]
    assert 38 <= passage["first"] <= 40 and 45 <= passage["end"] <= 47
    nothing = score_toxicity(documents, fit_toxicity(documents, labels.limit(0)))
    assert nothing.where("predicted = 1").count() == 0


def test_every_piece_counts_in_every_segmentation():
    """Pieces that share a slot of the lookup table, and one of 20 bytes."""
    made_up = sorted(set(prose(random.Random(5), 20_000)))
    slots: dict[int, list[str]] = {}
    for piece, key in zip(made_up, _piece_hashes(made_up).tolist()):
        slots.setdefault(key % SLOTS, []).append(piece)
    sharing = [piece for same in slots.values() if len(same) > 1 for piece in same]
    assert sharing
    long = "abcdefghijabcdefghij"
    pieces = sorted({*"abcdefghij", *sharing, long}) + ["▁" + long]
    counts = {"x": np.arange(len(pieces)) % 7 * 10.0, "y": np.arange(len(pieces)) % 5 * 10.0}
    words = [*sharing, long, "a" + long, long + "b", "".join(random.Random(6).choices("abcdefghijz", k=500)), "z" * 500]
    found = text_likelihoods(Texts(pa.array(words)), build_model(pieces, counts))
    for column, seen in enumerate(counts.values()):
        share = dict(zip(pieces, (seen + 0.1) / (seen.sum() + 0.1 * len(pieces))))
        for word, likely in zip(words, found[:, column]):
            sums = [0.0]  # logarithms
            for stop in range(1, len(word) + 1):
                ways = [sums[-1] + np.log(UNKNOWN)]
                for begin in range(stop):
                    inner = share.get(word[begin:stop], 0)
                    chance = inner if begin else share.get("▁" + word[:stop], 0) + UNKNOWN * inner
                    if chance:
                        ways.append(sums[begin] + np.log(chance))
                sums.append(np.logaddexp.reduce(ways))
            assert likely == pytest.approx(sums[-1])


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    words = {"en": "the of and with their house water through".split(), "de": "der und nicht straße wasser durch haus über".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=20)), k) for i in range(200) for k in [("en", "de")[i % 2]]]
    documents = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", "de"), (902, "", None)], "doc_id long, text string, lang string")
    model = fit_languages(documents.where("doc_id < 100"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r["doc_id"]: r for r in identify_languages(documents, model).collect()}
    assert all(found[i]["lang_pred"] == k and 0 <= found[i]["score"] <= 1 for i, _, k in rows)
    assert all(found[i]["lang_pred"] == "und" for i in (900, 901, 902))
    # Capitals count like small letters, accented ones too; numbers and marks alone are no language.
    again = spark.createDataFrame([(1, "STRASSE ÜBER HAUS"), (2, "straße über haus"), (3, "½ ² …"), (4, "ÜBER"), (5, "über")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in identify_languages(again, model).collect()}
    assert found[1]["lang_pred"] == found[2]["lang_pred"] == "de" and found[3]["lang_pred"] == "und"
    assert found[4]["score"] == found[5]["score"]


def test_the_segment_scan_takes_linear_time():
    """A running sum that keeps falling leaves every segment open to the ones after it."""

    def seconds(n: int) -> float:
        before = [-2.0 * i for i in range(n)]
        start = time.perf_counter()
        assert len(maximal_segments(before, [x + 1 for x in before])) == n
        return time.perf_counter() - start

    assert seconds(200_000) < 40 * min(seconds(20_000) for _ in range(3))


def test_held_out_labels_are_never_learned(spark):
    """Labels of held-out documents may say anything: the scores stay the same."""
    rng = random.Random(9)
    rows = [(i, " ".join(prose(rng, 60) + ["badword"] * (i % 3 == 0)), ("en", "de")[i % 2]) for i in range(300)]
    labels = [(i, int(i % 3 == 0)) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    crc = {i: zlib.crc32(str(i).encode()) for i in range(300)}

    def judged(labels):
        found = judge_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int")).drop("passages").collect()
        assert all(r["held_out"] == (crc[r["doc_id"]] % 3 == 1) for r in found)
        return sorted(map(tuple, found))

    assert judged(labels) == judged([(i, 1 - x if crc[i] % 3 == 1 else x) for i, x in labels])

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def predicted(rows):
        found = predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary).collect()
        assert all(r["held_out"] == (crc[r["doc_id"]] % 4 == 2) for r in found)
        return sorted(map(tuple, found))

    assert predicted(rows) == predicted([(i, t, "xx" if crc[i] % 4 == 2 else x) for i, t, x in rows])


def test_repeated_documents_are_mixed_row_by_row(spark):
    rows = [(i, "word " * 10, "a") for i in range(20)] * 3
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) == 60 and sum(r["taken"] for r in mixed) == mixed[0]["target"] == 600


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (
        near_duplicates(documents),
        describe_repeated_passages(documents),
        remove_repeated_passages(documents),
        judge_documents(documents, labels),
        keep_good_documents(documents, labels),
        mix_sources(documents),
        take_mix(documents),
        score_toxicity(documents, fit_toxicity(documents, labels)),
    ):
        assert found.count() == 0
