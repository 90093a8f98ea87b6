"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of one fixed vocabulary. A word
can be cut into pieces in many ways; the forward algorithm sums the probability of
all of them, so no single segmentation has to be right. A text's score is the
product over its words, which are its runs of letters in lower case.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.samples import rows_of_sample
from atelier.llm.textscan import Texts, groups
from atelier.llm.toxicity import held_out

SLOTS = 1 << 20
#: Sums are brought back into range after so many bytes of a word.
RESCALED = 32
#: Probability of a byte that no piece covers, and what sums are scaled by for each byte.
UNKNOWN, SCALE = 1e-5, 12.0
UNDETERMINED = "und"



def only_letters(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with one space for each run of anything but letters and their marks."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")


@dataclass
class LanguageModel:
    """``slot`` maps a piece's hash to its row in ``keys`` and in ``start`` and ``inner``, which have a column per language.

    ``start`` is the probability of the piece at the start of a word, ``inner``
    within one. Pieces that share a slot, ``crowd`` at most, have rows one after
    the other. ``sizes`` are the lengths of pieces in bytes.
    """

    languages: list[str]
    slot: np.ndarray
    keys: np.ndarray
    start: np.ndarray
    inner: np.ndarray
    crowd: int
    sizes: list[int]


def _piece_hashes(pieces: list[str]) -> np.ndarray:
    texts = Texts(pa.array(pieces), separators=np.zeros(256, dtype=bool))
    return texts.bytes_hash.spans(texts.offsets[:-1], texts.offsets[1:])


def build_model(pieces: list[str], counts: dict[str, np.ndarray]) -> LanguageModel:
    """Probabilities from counts of the vocabulary's pieces in each language, each piece seen a fraction once more.

    A piece with a leading ``▁`` starts a word. A start may also be cut into the
    lone mark and an inner piece; both ways are summed.
    """
    languages = sorted(counts)
    share = np.stack([(counts[x] + 0.1) / (counts[x].sum() + 0.1 * len(pieces)) for x in languages], axis=1)
    mark = share[pieces.index("▁")] if "▁" in pieces else np.full(len(languages), UNKNOWN)
    plain = sorted({p.removeprefix("▁") for p in pieces} - {""})
    row = {p: i for i, p in enumerate(plain)}
    start, inner = np.zeros((2, len(plain), len(languages)))
    for i, piece in enumerate(pieces):
        at = row.get(piece.removeprefix("▁"))
        if at is not None:
            (start if piece.startswith("▁") else inner)[at] += share[i]
    start += mark * inner
    keys = _piece_hashes(plain)
    order = np.argsort(keys & np.uint64(SLOTS - 1), kind="stable")
    keys, start, inner = keys[order], start[order], inner[order]
    slot = np.full(SLOTS, -1, dtype=np.int32)
    place, first, sharing = np.unique(keys & np.uint64(SLOTS - 1), return_index=True, return_counts=True)
    slot[place.astype(np.int64)] = first
    sizes = sorted({len(p.encode()) for p in plain})
    return LanguageModel(languages, slot, keys, start, inner, int(sharing.max(initial=1)), sizes)


def word_likelihoods(texts: Texts, start: np.ndarray, end: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log-probability of each word (a byte range) in each language, summed over all its segmentations.

    All words advance together, one byte at a time.
    """
    length = end - start
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    # Longer words come first, so each step holds those that still go on.
    whole = np.ones((len(start), len(model.languages)))
    scale = np.zeros((len(start), 1))
    # Sums up to each of the last bytes, as far back as a piece can start.
    sums = deque([whole.copy()], maxlen=model.sizes[-1])
    for stop in range(1, int(length.max(initial=0)) + 1):
        active = int(np.searchsorted(-length, -stop, side="right"))
        total = sums[-1][:active] * (UNKNOWN * SCALE)
        for size in model.sizes:
            if size > stop:
                break
            begin = start[:active] + stop - size
            hashes = texts.bytes_hash.spans(begin, begin + size)
            found = model.slot[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)]
            hit = np.flatnonzero(found >= 0)
            rows, hashes = found[hit], hashes[hit]
            for _ in range(model.crowd - 1):
                rows = np.minimum(rows + (model.keys[rows] != hashes), len(model.keys) - 1)
            same = model.keys[rows] == hashes
            hit, rows = hit[same], rows[same]
            total[hit] += sums[-size][hit] * (model.start if size == stop else model.inner)[rows] * SCALE**size
        sums.append(total)
        whole[:active] = total
        if stop % RESCALED == 0:
            most = total.max(axis=1, keepdims=True)
            for kept in (*sums, whole):
                kept[:active] /= most
            scale[:active] += np.log(most)
    out = np.empty_like(whole)
    out[order] = np.log(whole) + scale - length[:, None] * np.log(SCALE)
    return out


def text_likelihoods(texts: Texts, model: LanguageModel) -> np.ndarray:
    """Log-probability of each document in each language; each distinct word is scored once."""
    _, first, which = np.unique(texts.word_hash, return_index=True, return_inverse=True)
    by_word = word_likelihoods(texts, texts.start[first], texts.end[first], model)
    total = np.concatenate((np.zeros((1, len(model.languages))), np.cumsum(by_word[which], axis=0)))
    return np.diff(total[texts.doc_words], axis=0)


def fit_languages(documents: DataFrame, vocabulary: str, max_rows: int = 8_000) -> LanguageModel | None:
    """Count the pieces of a ``sentencepiece`` vocabulary in at most ``max_rows`` documents with a known ``lang``.

    Returns None if no document has one.
    """
    labelled = documents.where("lang IS NOT NULL").select("doc_id", F.col("lang").alias("language"))
    sample = rows_of_sample(documents.select("doc_id", "text"), labelled, max_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        cutter = SentencePieceProcessor(model_file=vocabulary)
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(only_letters(batch.column("text")), batch.column("language").to_pylist()):
                words = (text.as_py() or "").strip()
                seen = totals.setdefault(language, np.zeros(cutter.get_piece_size(), dtype=np.int64))
                seen += np.bincount(np.array(cutter.encode(words), dtype=np.int64), minlength=len(seen))
        for language, seen in totals.items():
            piece = np.flatnonzero(seen)
            columns = [pa.array([language] * len(piece), pa.string()), pa.array(piece), pa.array(seen[piece])]
            yield pa.RecordBatch.from_arrays(columns, ["language", "piece", "seen"])

    rows = sample.mapInArrow(count, "language string, piece long, seen long").groupBy("language", "piece").agg(F.sum("seen"))
    from sentencepiece import SentencePieceProcessor

    cutter = SentencePieceProcessor(model_file=vocabulary)
    pieces = [cutter.id_to_piece(i) for i in range(cutter.get_piece_size())]
    counts: dict[str, np.ndarray] = {}
    for language, piece, seen in rows.collect():
        counts.setdefault(language, np.zeros(len(pieces)))[piece] = seen
    return build_model(pieces, counts) if counts else None


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its posterior probability) of every document's whole text.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if there is no model. Ties go to the language that sorts first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch):
                column = part.column("text")
                language, score = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
                if model:
                    texts = Texts(only_letters(column))
                    likely = text_likelihoods(texts, model)
                    best = likely.argmax(axis=1)
                    posterior = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
                    has_letter = pc.match_substring_regex(column, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
                    for d in np.flatnonzero(has_letter):
                        language[d], score[d] = model.languages[best[d]], posterior[d]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(language), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def predict_languages(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Fit on three quarters of the documents and predict for all; the last quarter is marked ``held_out``."""
    out = held_out(4, 2)
    found = identify_languages(documents, fit_languages(documents.where(~out), vocabulary))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")
