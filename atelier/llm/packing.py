"""Packing token sequences into batches with the least padding.

Sequences of one batch are padded to one length. Dynamic programming over the
histogram of all lengths finds the bucket boundaries with the fewest padding
tokens overall; each bucket then fills batches of a fixed token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.token_ids import encoder
from atelier.operators.ranking import materialize

#: Rows numbered by one task when batches are formed.
SHARD = 65_536


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row's whole text (0 for a null one)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in batches:
            counts = [len(words.encode(text.as_py())) // words.width for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Ascending padded lengths of at most ``buckets`` buckets that minimise padding over a histogram.

    ``lengths`` are distinct and ascending. A bucket ends at a length that
    occurs, so with as many buckets as lengths nothing is padded.
    """
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate(([0], np.cumsum(counts, dtype=np.float64)))
    # Padded tokens of a bucket over lengths i..j-1 are lengths[j-1] * (rows[j] - rows[i]); the tokens themselves are fixed.
    cost = lengths.astype(np.float64) * rows[1:]
    choice = []
    for _ in range(1, min(buckets, n)):
        best, came = np.empty(n), np.zeros(n, dtype=np.int64)
        for j in range(n):
            totals = np.concatenate(([0.0], cost[:j])) + lengths[j] * (rows[j + 1] - rows[: j + 1])
            came[j] = np.argmin(totals)
            best[j] = totals[came[j]]
        choice.append(came)
        cost = best
    bounds, j = [], n
    for came in reversed(choice):
        bounds.append(int(lengths[j - 1]))
        j = int(came[j - 1])
        if j == 0:
            return bounds[::-1]
    return [*([int(lengths[j - 1])]), *bounds[::-1]]


def pack_sequences(
    tokens: DataFrame, longest: int = 4096, buckets: int = 12, batch_tokens: int = 65_536
) -> DataFrame:
    """Assign every token of every document to a place in a batch.

    ``tokens`` has ``doc_id`` and ``n_tokens``. A document of more than
    ``longest`` tokens becomes several sequences, so nothing is cut off; one
    without tokens (0 or null) makes no sequence. Returns one row per sequence:
    ``doc_id``, ``piece`` and ``first_token`` (where it starts in its document),
    ``n_tokens``, ``padded_length`` (its bucket), ``batch_id`` and ``slot``.
    ``padded_length`` times the slots of a batch never exceeds the larger of
    ``batch_tokens`` and one sequence. Repeated rows are packed as often as
    they come.
    """
    pieces = tokens.where("n_tokens > 0").select(
        "doc_id",
        F.col("n_tokens").alias("all"),
        F.posexplode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(longest).cast("long"))).alias("piece", "first_token"),
    )
    pieces = materialize(
        pieces.select("doc_id", "piece", "first_token", F.least(F.lit(longest), F.col("all") - F.col("first_token")).cast("long").alias("n_tokens"))
    )
    # One row for each length up to ``longest``.
    histogram = sorted(tuple(r) for r in pieces.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    bounds = best_boundaries(lengths, counts, buckets)
    per_bucket = {b: int(counts[(lengths <= b) & (lengths > a)].sum()) for a, b in zip([0, *bounds], bounds)}

    length, slots, shards = F.lit(None).cast("long"), F.lit(1), F.lit(1)
    for bound in reversed(bounds):
        inside = F.col("n_tokens") <= bound
        length = F.when(inside, F.lit(bound).cast("long")).otherwise(length)
        slots = F.when(inside, F.lit(max(1, batch_tokens // bound))).otherwise(slots)
        shards = F.when(inside, F.lit(-(-per_bucket[bound] // SHARD))).otherwise(shards)
    rows = pieces.withColumns({"padded_length": length, "slots": slots})
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), shards))
    order = Window.partitionBy("padded_length", "shard").orderBy(F.xxhash64("piece", "doc_id"), "doc_id", "piece")
    rows = rows.withColumn("row", F.row_number().over(order) - 1)
    batch = F.concat_ws("-", "padded_length", "shard", F.floor(F.col("row") / F.col("slots")))
    return rows.select(
        "doc_id",
        F.col("piece").cast("long").alias("piece"),
        "first_token",
        "n_tokens",
        "padded_length",
        batch.alias("batch_id"),
        (F.col("row") % F.col("slots")).cast("int").alias("slot"),
    )
