"""Removal of passages that repeat anywhere in a corpus, by anchors and exact window counts.

A window is a run of words of fixed length. Its anchor is the word sequence with
the smallest hash in it. Equal windows have equal anchors, so all places where a
passage stands meet under the same anchor, and neighbouring windows of a document
that share one make a stretch.

Where all stretches under an anchor are alike, all their windows repeat. Where they
differ, their windows are counted one by one by hash. The windows found are exactly
those whose word sequence starts more than once in the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.textscan import Texts, groups
from atelier.operators.ranking import materialize

WINDOW = 35
# Words of an anchor; a window of 35 words holds 26 of them and keeps one.
ANCHOR = 10


def _anchors(texts: Texts, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: first window, number of windows, anchor word, document."""
    start, doc = texts.windows(window)
    if not len(start):
        return start, start, start, doc
    last = len(texts.start) - ANCHOR + 1
    at = np.arange(last)
    grams = texts.words_hash.spans(at, at + ANCHOR)
    # The upper half orders the anchors, the lower half is the place: the first of equal ones wins.
    best = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    reach, span = window - ANCHOR + 1, 1
    while 2 * span <= reach:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if span < reach:
        best = np.minimum(best[: len(best) - (reach - span)], best[reach - span :])
    anchor = (best[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    return start[first], np.diff(np.append(first, len(start))), anchor[first], doc[first]


def _stretches(window: int):
    """Each anchor of a document with a hash of the whole stretch that its windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch):
                texts = Texts(part.column("text"))
                first, count, anchor, doc = _anchors(texts, window)
                stretch = texts.words_hash.spans(first, first + count + window - 1)
                place = ((anchor - first).astype(np.uint64) << np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
                rows = pa.array(doc)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(texts.words_hash.spans(anchor, anchor + ANCHOR).view(np.int64)),
                        pa.array((stretch ^ place).view(np.int64)),
                        part.column("doc_id").take(rows),
                        part.column("row_hash").take(rows),
                        pa.array((first - texts.doc_words[doc]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                    ],
                    ["anchor", "stretch", "doc_id", "row_hash", "first", "count"],
                )

    return run


def _edge_windows(window: int):
    """Hashes of the windows in the stretches where copies differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch):
                texts = Texts(part.column("text"))
                edges = part.column("edges")
                sizes = np.diff(edges.offsets.to_numpy())
                runs = edges.flatten()
                first = runs.field("first").to_numpy(zero_copy_only=False).astype(np.int64)
                count = runs.field("count").to_numpy(zero_copy_only=False).astype(np.int64)
                doc = np.repeat(np.arange(part.num_rows), sizes)
                of = np.repeat(np.arange(len(first)), count)
                inner = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
                place = first[of] + inner
                start = texts.doc_words[doc[of]] + place
                rows = pa.array(doc[of])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(texts.words_hash.spans(start, start + window).view(np.int64)),
                        part.column("doc_id").take(rows),
                        part.column("row_hash").take(rows),
                        pa.array(place.astype(np.int32)),
                    ],
                    ["window", "doc_id", "row_hash", "first"],
                )

    return run


def _kept_words(text: str | None, factors: pa.ListScalar, window: int) -> tuple[list[bytes], list[bytes]]:
    """All words of a text, and those that no window of its factors covers."""
    words = (text or "").encode().split()
    change = np.zeros(len(words) + 1, dtype=np.int64)
    if factors.is_valid and len(factors.values):
        first = factors.values.field("first").to_numpy(zero_copy_only=False)
        count = factors.values.field("count").to_numpy(zero_copy_only=False)
        np.add.at(change, first, 1)
        np.add.at(change, first + count + window - 1, -1)
    keep = np.cumsum(change[:-1]) == 0
    return words, words if keep.all() else list(compress(words, keep.tolist()))


def _describe(window: int):
    """Counts of words and the digest of what is kept, for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, factors in zip(batch.column("text"), batch.column("factors")):
                words, kept = _kept_words(text.as_py(), factors, window)
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
                names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return run


def _cut(window: int):
    """The rows with their texts cut; texts that lose nothing stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch):
                texts = []
                for text, factors in zip(part.column("text").to_pylist(), part.column("factors")):
                    words, kept = _kept_words(text, factors, window)
                    texts.append(text if len(kept) == len(words) else b" ".join(kept).decode())
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return run


def _same(a: DataFrame, b: DataFrame, *names: str) -> Column:
    condition = F.lit(True)
    for name in names:
        condition = condition & a[name].eqNullSafe(b[name])
    return condition


def duplicate_factors(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of windows that stand elsewhere too: ``doc_id``, ``row_hash``, ``factors`` (array of first word, count)."""
    stretches = documents.mapInArrow(
        _stretches(window),
        "anchor long, stretch long, doc_id long, row_hash long, first int, count int",
    )
    blocks = (
        stretches.groupBy("anchor")
        .agg(F.count("*").alias("places"), F.min("stretch").alias("low"), F.max("stretch").alias("high"))
        .where("places > 1")
        .select("anchor", (F.col("low") != F.col("high")).alias("differs"))
    )
    run = F.struct("first", "count")
    found = materialize(
        stretches.drop("stretch")
        .join(blocks, "anchor")
        .groupBy("doc_id", "row_hash")
        .agg(
            F.collect_set(F.when(~F.col("differs"), run)).alias("inner"),
            F.collect_set(F.when(F.col("differs"), run)).alias("edges"),
        )
    )
    edged = found.where(F.size("edges") > 0).select("doc_id", "row_hash", "edges")
    windows = documents.join(edged, _same(documents, edged, "doc_id", "row_hash")).select(
        documents["doc_id"], documents["row_hash"], "text", "edges"
    )
    windows = materialize(
        windows.mapInArrow(_edge_windows(window), "window long, doc_id long, row_hash long, first int")
    )
    repeated = windows.groupBy("window").agg(F.count("*").alias("places")).where("places > 1").select("window")
    edges = (
        windows.join(repeated, "window")
        .groupBy("doc_id", "row_hash")
        .agg(F.collect_set(F.struct("first", F.lit(1).alias("count"))).alias("factors"))
    )
    return (
        found.select("doc_id", "row_hash", F.col("inner").alias("factors"))
        .unionByName(edges)
        .groupBy("doc_id", "row_hash")
        .agg(F.flatten(F.collect_list("factors")).alias("factors"))
    )


def _parsed(documents: DataFrame, window: int) -> DataFrame:
    """Every input row as ``row``, with its ``doc_id``, ``text`` and ``factors``."""
    rows = documents.select(
        F.struct(*[documents[c] for c in documents.columns if c != "text"]).alias("row"),
        documents["doc_id"].cast("long").alias("doc_id"),
        documents["text"].cast("string").alias("text"),
    ).withColumn("row_hash", F.xxhash64("text"))
    factors = materialize(duplicate_factors(rows.select("doc_id", "text", "row_hash"), window))
    found = rows.join(factors, _same(rows, factors, "doc_id", "row_hash"), "left")
    return found.select("row", rows["doc_id"], "text", "factors")


def describe_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """What every document loses if all words in repeated runs of ``window`` words are taken out.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words
    are compared unchanged. All places of a repeated run lose it, the first one
    too, and runs are judged on the input, not on what is left of it.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256`` (of the kept words joined by one space). A null text has no
    words. Repeated rows count as places of their own.
    """
    parsed = _parsed(documents.select("doc_id", "text"), window).drop("row")
    return parsed.mapInArrow(_describe(window), "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` without the words that ``describe_repeated_passages`` counts as removed.

    All other columns stay. A text that loses words has the rest joined by one
    space; every other text is unchanged, null included.
    """
    parsed = _parsed(documents, window).select("row", "text", "factors")
    kind = parsed.schema["row"].dataType.simpleString()
    cut = parsed.mapInArrow(_cut(window), f"row {kind}, text string")
    return cut.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
