"""Quality rules: boosted trees over statistics of whole documents.

A document fails outright if it is very short or mostly repeats itself. All
others are judged by trees fitted to labelled documents. More symbols, repeated
lines or repeated words can never raise a document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.boosted_trees import Trees, fit_trees
from atelier.llm.textscan import Texts, groups, mix
from atelier.operators.ranking import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents whose probability of good quality is below this are rejected.
MIN_QUALITY = 0.3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits", "n_marks"]
#: Features of the trees, and how quality may move with each.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_lines_per_word": -1,
    "repeated_share": -1,
    "capital_share": 0,
    "digit_share": 0,
    "marks_per_word": 0,
}


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _members(b"#*$%&|<>")
_CAPITALS = _members(bytes(range(65, 91)))
_DIGITS = _members(b"0123456789")
_MARKS = _members(b".,;:!?")


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document, by document."""
    n = len(texts.n_words)
    if not len(texts.data):
        return np.zeros(n, dtype=np.int64)
    breaks = np.flatnonzero(texts.data == 10)
    start = np.union1d(texts.offsets[:-1], breaks + 1)
    start = start[start < len(texts.data)]
    end = np.append(start[1:], len(texts.data))
    end = end - (texts.data[end - 1] == 10)
    full = np.searchsorted(texts.start, end) > np.searchsorted(texts.start, start)
    start, end = start[full], end[full]
    doc = np.searchsorted(texts.offsets, start, side="right") - 1
    lines = texts.bytes_hash.spans(start, end)
    order = np.lexsort((lines, doc))
    again = (lines[order][1:] == lines[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    return np.bincount(doc[order][1:][again], minlength=n)


def _repeated_words(texts: Texts) -> np.ndarray:
    """Words in three-word windows that stand twice or more in their document, by document."""
    start, doc = texts.windows(3)
    key = mix(texts.words_hash.spans(start, start + 3) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(texts.start), dtype=bool)
    for i in range(3):
        covered[start[twice] + i] = True
    return np.diff(np.concatenate(([0], np.cumsum(covered)))[texts.doc_words])


def count_texts(texts: Texts) -> np.ndarray:
    """``COUNTS`` of each document, one row per document."""
    data = texts.data
    characters = texts.in_word & ((data & 0xC0) != 0x80)
    by_byte = [texts.per_doc(x) for x in (characters, _SYMBOLS[data])]
    more = [texts.per_doc(x[data]) for x in (_CAPITALS, _DIGITS, _MARKS)]
    return np.stack([texts.n_words, *by_byte, _repeated_lines(texts), _repeated_words(texts), *more], axis=1)


def features(counts: np.ndarray) -> np.ndarray:
    """``FEATURES`` from ``COUNTS``."""
    words, chars, symbols, lines, repeated, capitals, digits, marks = counts.T.astype(float)
    per_word, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    shares = [symbols / per_word, lines / per_word, repeated / per_word, capitals / per_char, digits / per_char]
    return np.stack([np.log1p(words), chars / per_word, *shares, marks / per_word], axis=1)


def verdicts(counts: np.ndarray, trees: Trees | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base_failed``, ``quality`` and ``kept`` of each row of counts."""
    failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
    quality = trees.probability(features(counts)) if trees else np.ones(len(counts))
    return failed, quality, ~failed & (quality >= MIN_QUALITY)


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every document's whole text; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch):
                counts = count_texts(Texts(part.column("text"))).astype(np.int64)
                columns = [part.column("doc_id"), *[pa.array(c) for c in np.ascontiguousarray(counts.T)]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def fit_quality(statistics: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees | None:
    """Fit the trees to ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_rows`` labelled documents are used, those whose ids hash
    lowest. Without labels of both kinds there are no trees (None), and only the
    fixed rules decide.
    """
    labels = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = statistics.join(labels, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).limit(max_rows)
    rows = np.array(rows.select(*COUNTS, "quality").collect(), dtype=float).reshape(-1, len(COUNTS) + 1)
    if len(np.unique(rows[:, -1])) < 2:
        return None
    return fit_trees(features(rows[:, :-1]), rows[:, -1], np.array(list(FEATURES.values())))


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id``, ``COUNTS``, ``base_failed``, ``quality`` (0 to 1) and
    ``kept``, one row per input row. Columns other than ``doc_id`` and ``text``
    are ignored.
    """
    statistics = materialize(document_statistics(documents))
    trees = fit_quality(statistics, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
            columns = [pa.array(x) for x in verdicts(counts, trees)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "base_failed", "quality", "kept"])

    kinds = ", ".join(f"{c} long" for c in ["doc_id", *COUNTS])
    return statistics.mapInArrow(run, f"{kinds}, base_failed boolean, quality double, kept boolean")


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns.

    Texts are counted again where they lie instead of being joined to their
    verdicts, so no text is shuffled.
    """
    trees = fit_quality(materialize(document_statistics(documents)), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch):
                kept = verdicts(count_texts(Texts(part.column("text"))), trees)[2]
                yield part.filter(pa.array(kept))

    return documents.mapInArrow(run, documents.schema)
