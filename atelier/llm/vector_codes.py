"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The distinct parts of a batch, sorted, form a trie with one level per dimension.
Each node holds the squared distances of its prefix to all entries of the codebook,
which are those of its parent plus one dimension's share, so parts with a common
prefix share that work. Leaves take the nearest entry and add their parts, as often
as they stand in the batch, to its sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.whole_vectors import as_long, for_distances, group_means, group_sums, long_sum, rows_of, wide_rows
from atelier.operators.ranking import materialize

#: Leaves whose nodes are held at once.
STRIP = 1_024


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each part; ties go to the smaller number.

    ``parts`` are distinct rows in lexicographic order: the leaves of the trie,
    depth first. They are walked in strips. A strip's nodes of one depth get their
    distances together, and a strip repeats at most one path of the one before.
    """
    parts, entries = for_distances(parts, entries)
    which, best = np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts), dtype=parts.dtype)
    for at in range(0, len(parts), STRIP):
        strip = parts[at : at + STRIP]
        # The first dimension in which a leaf leaves the path of the leaf before it.
        branch = np.concatenate(([0], (strip[1:] != strip[:-1]).argmax(axis=1)))
        node, distance = np.zeros(len(strip), dtype=np.int64), np.zeros((1, len(entries)), dtype=parts.dtype)
        for depth in range(strip.shape[1]):
            opens = branch <= depth
            step = strip[opens, depth, None] - entries[:, depth]
            distance = distance[node[opens]] + step * step
            node = np.cumsum(opens) - 1
        which[at : at + STRIP] = distance.argmin(axis=1)
        best[at : at + STRIP] = distance.min(axis=1)
    return which, best


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, and which of them each row is."""
    order = np.lexsort(parts.T[::-1])
    new = np.ones(len(parts), dtype=bool)
    new[1:] = (parts[order[1:]] != parts[order[:-1]]).any(axis=1)
    which = np.empty(len(parts), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return parts[order[new]], which


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Code of every vector, with codebooks fitted to all of them.

    ``vectors`` has ``vec_id``, ``vector`` (whole numbers) and ``label``; other
    columns are ignored. Rows with no vector or an empty one take no part, and neither do those
    whose vector has another width than most. Vectors are cut into ``parts``
    consecutive parts, equal where the width allows. The codebook of a part starts
    with that part of the ``entries`` smallest ids. In each round every part goes
    to its nearest entry, and entries move to the means of their parts, rounded
    down; unused entries stay. Repeated rows count as often as they come.

    Returns ``vec_id``, ``code`` (two hex digits per part), ``error`` (squared
    distance to the coded vector), ``label_error`` (errors summed over the label;
    missing labels count as one) and ``codebooks_sha256``. Sums that a long
    can't hold are given as the largest long.
    """
    if entries > 256:
        raise ValueError("two hex digits name 256 entries at most")
    spark = vectors.sparkSession
    vectors = materialize(vectors.where(F.size("vector") > 0).select("vec_id", "label", "vector"))
    usual = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 0
    vectors = vectors.where(F.size("vector") == width)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    first = np.array([r["vector"] for r in first], dtype=np.int64).reshape(len(first), width)
    cuts = [width * i // parts for i in range(parts + 1)]
    codebooks = [first[:, a:b].copy() for a, b in zip(cuts, cuts[1:])]
    widest = max(b - a for a, b in zip(cuts, cuts[1:]))

    def assign(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each part of the vectors: its distinct values, which of them each row has, their entries and distances."""
        own = rows_of(batch.column("vector"), width)
        for codebook, a, b in zip(codebooks, cuts, cuts[1:]):
            distinct, which = _distinct(own[:, a:b])
            yield distinct, which, *nearest_entries(distinct, codebook)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for part, (distinct, which, entry, _) in enumerate(assign(batch)):
                found, sums, counts = group_sums(distinct, entry, np.bincount(which))
                sums = np.pad(sums, ((0, 0), (0, widest - sums.shape[1])))
                columns = [pa.array(np.full(len(found), part, dtype=np.int32)), pa.array(found.astype(np.int32)), pa.array(counts), wide_rows(sums)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = [(entry[which], distance[which]) for _, which, entry, distance in assign(batch)]
            codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            error = sum(d.astype(object if d.dtype == object else np.int64) for _, d in found)
            columns = [*batch.select(["vec_id", "label"]).columns, pa.array([c.tobytes().hex() for c in codes]), as_long(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    for _ in range(rounds):
        partial = vectors.mapInArrow(add_up, "part int, entry int, n long, sums array<decimal(38,0)>")
        codebooks = [c.copy() for c in codebooks]
        for (part, entry), mean in group_means(partial, ["part", "entry"]).items():
            codebooks[part][entry] = mean[: codebooks[part].shape[1]]
    label = vectors.schema["label"].dataType.simpleString()
    found = materialize(vectors.mapInArrow(describe, f"vec_id long, label {label}, code string, error long"))

    # Written, so that Spark knows its size and sends it to all tasks only if it is small.
    errors = materialize(found.groupBy("label").agg(long_sum("error").alias("label_error")))
    numbers = ",".join(str(x) for c in codebooks for x in c.ravel().tolist())
    checksum = spark.createDataFrame([(numbers,)], "numbers string").select(F.sha2("numbers", 256)).first()[0]
    return found.join(errors, found["label"].eqNullSafe(errors["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
