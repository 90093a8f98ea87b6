"""Toxic passages by maximum-scoring segments over token log-odds.

Each token has a log-odds weight between toxic and clean documents, smoothed by
a Dirichlet prior; only weights that stand out count, and all other tokens cost a
little. A linear-time scan finds all maximal segments of a document. How high
segments score by chance follows an extreme-value distribution whose parameters
come from clean documents; the surprise of all significant segments together is
turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.samples import rows_of_sample
from atelier.llm.textscan import Texts, groups, mix

#: Weights are kept by hash; words that share a slot share a weight.
SLOTS = 1 << 22
#: A word is looked up whole and by its first letters, so that inflected forms count too.
PREFIXES = (4, 5)
PRIOR = 0.5
#: A weight counts if it is at least this, less so many standard errors.
MIN_WEIGHT, ERRORS = 1.0, 2.0
#: What a token without a weight of its own takes off a segment.
COST = 0.05
THRESHOLD = 0.7

SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class ToxicityModel:
    """Slots with a weight, parameters of chance scores, and the two of the final logistic curve."""

    slots: np.ndarray
    weights: np.ndarray
    decay: float = 1.0
    density: float = 1.0
    slope: float = 1.0
    offset: float = -4.0

    def table(self) -> np.ndarray:
        """Weight of every slot."""
        out = np.zeros(SLOTS, dtype=np.float32)
        out[self.slots] = self.weights
        return out


def _slots(texts: Texts) -> list[np.ndarray]:
    """Slot of each token, whole and by each prefix."""
    hashes = [texts.word_hash]
    for i, length in enumerate(PREFIXES, 1):
        prefix = texts.bytes_hash.spans(texts.start, np.minimum(texts.start + length, texts.end))
        hashes.append(mix(prefix + np.uint64(i)))
    return [(h & np.uint64(SLOTS - 1)).astype(np.int64) for h in hashes]


def _scores(texts: Texts, weights: np.ndarray) -> np.ndarray:
    best = np.zeros(len(texts.start))
    for slots in _slots(texts):
        np.maximum(best, weights[slots], out=best)
    return np.where(best > 0, best, -COST)


def maximal_segments(before: list[float], after: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, given the running sum before and after each positive token.

    Returns first and last positive token and score of each segment. Every
    token joins or closes a segment once, so time is linear.
    """
    # First, last, sum before, sum after, and the place of the nearest earlier segment that starts lower (-1: none).
    found: list[tuple[int, int, float, float, int]] = []
    for i, (low, high) in enumerate(zip(before, after)):
        first, k = i, len(found) - 1
        while True:
            # Segments passed over by a link start no lower than the one that has it.
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                break
            first, _, low, _, earlier = found[k]
            del found[k:]
            k = earlier
        found.append((first, i, low, high, k))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def segments_of(texts: Texts, weights: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Documents that have positive tokens, with their maximal segments as first word, end word and score."""
    scores = _scores(texts, weights)
    total = np.concatenate(([0.0], np.cumsum(scores)))
    positive = np.flatnonzero(scores > 0)
    doc = np.searchsorted(texts.doc_words, positive, side="right") - 1
    for at in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(doc)) + 1):
        if len(at):
            tokens, d = positive[at], int(doc[at[0]])
            origin = texts.doc_words[d]
            found = maximal_segments(total[tokens].tolist(), total[tokens + 1].tolist())
            yield d, [(int(tokens[a] - origin), int(tokens[b] + 1 - origin), s) for a, b, s in found]


def surprise(segments: list[tuple[int, int, float]], n_tokens: int, model: ToxicityModel) -> float:
    """Sum over significant segments of minus the log of how many as high are expected by chance."""
    chance = np.log(model.density * max(n_tokens, 1))
    return sum(max(0.0, model.decay * s - chance) for _, _, s in segments)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, held near (1, -2) by a light penalty."""
    rows, beta, centre = np.stack([x, np.ones(len(x))], axis=1), np.array([1.0, -2.0]), np.array([1.0, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        gradient = rows.T @ (p - y) + 0.1 * (beta - centre)
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), gradient)
        beta = beta - np.clip(step, -1, 1)
    return max(float(beta[0]), 1e-3), float(beta[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Without toxic examples all weights are zero and every score is low.
    """
    sample = rows_of_sample(
        documents.select("doc_id", "text"), labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")), max_rows
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, SLOTS), dtype=np.int32)
        for batch in batches:
            for part in groups(batch):
                texts = Texts(part.column("text"), lower=True, separators=SEPARATORS)
                toxic = part.column("toxic").to_numpy()
                doc = texts.doc_of_word
                # Documents are counted, not tokens: one that repeats a word is one witness.
                seen = np.unique(np.concatenate([doc * SLOTS + s for s in _slots(texts)]))
                for kind in (0, 1):
                    totals[kind] += np.bincount((seen % SLOTS)[toxic[seen // SLOTS] == kind], minlength=SLOTS)
        slot = np.flatnonzero(totals.any(axis=0))
        # Slot -1 holds the sums over all slots.
        columns = [np.append(slot, -1), *(np.append(x[slot], x.sum()).astype(np.int64) for x in totals)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["slot", "clean", "toxic"])

    counts = sample.mapInArrow(count, "slot long, clean long, toxic long").groupBy("slot")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 1").orderBy("slot")
    slot, clean, toxic = np.array(counts.collect(), dtype=np.int64).reshape(-1, 3).T
    if not len(slot) or slot[0] != -1:
        return ToxicityModel(slot[:0], np.zeros(0))
    odds = [np.log((x[1:] + PRIOR) / (x[0] - x[1:] + PRIOR)) for x in (clean, toxic)]
    slot, clean, toxic = slot[1:], clean[1:], toxic[1:]
    spread = np.sqrt(1 / (clean + PRIOR) + 1 / (toxic + PRIOR))
    weight = odds[1] - odds[0]
    stands_out = weight - ERRORS * spread >= MIN_WEIGHT
    model = ToxicityModel(slot[stands_out], weight[stands_out])
    if not len(model.slots):
        return model

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.table()
        for batch in batches:
            for part in groups(batch):
                texts = Texts(part.column("text"), lower=True, separators=SEPARATORS)
                found = dict(segments_of(texts, weights))
                scores = [[s for _, _, s in found.get(d, [])] for d in range(part.num_rows)]
                columns = [part.column("toxic"), pa.array(texts.n_words), pa.array(scores, pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "n", "scores"])

    rows = sample.mapInArrow(scan, "toxic int, n long, scores array<double>").collect()
    # Chance scores fall off as exp(-decay * score): clean documents tell how fast and how often.
    chance = np.array([s for r in rows if r["toxic"] == 0 for s in r["scores"]] + [float(model.weights.mean())])
    tokens = sum(r["n"] for r in rows if r["toxic"] == 0) + 1
    model.decay = 1 / max(float(chance.mean()), 1e-6)
    model.density = len(chance) / tokens
    x = np.array([surprise([(0, 0, s) for s in r["scores"]], r["n"], model) for r in rows])
    model.slope, model.offset = _fit_curve(x, np.array([r["toxic"] for r in rows]))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` and ``passages`` of every document's whole text.

    ``passages`` are the significant segments: first word, end word (exclusive)
    and score, in words of letters and digits. Empty and null texts have the
    lowest score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.table()
        for batch in batches:
            for part in groups(batch):
                texts = Texts(part.column("text"), lower=True, separators=SEPARATORS)
                evidence = np.zeros(part.num_rows)
                passages: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for d, found in segments_of(texts, weights):
                    n = int(texts.n_words[d])
                    evidence[d] = surprise(found, n, model)
                    high = [x for x in found if surprise([x], n, model) > 0]
                    passages[d] = [{"first": a, "end": b, "score": s} for a, b, s in high]
                score = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.offset, -30, 30)))
                kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
                columns = [part.column("doc_id"), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32)), pa.array(passages, kind)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted", "passages"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, score double, predicted int, passages array<struct<first: int, end: int, score: double>>"
    )


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from fitting: its id's checksum leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def judge_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on two thirds of the labels and score every document; the other third is marked ``held_out``."""
    out = held_out(3, 1)
    scored = score_toxicity(documents, fit_toxicity(documents, labels.where(~out)))
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted", "passages")
