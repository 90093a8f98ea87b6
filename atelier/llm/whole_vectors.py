"""Vectors of whole numbers: rounding them down, and exact sums and squared distances of any size."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALLEST, LARGEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: Type of sums that may outgrow a long.
WIDE = pa.decimal128(38, 0)


def quantised(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is null or has a null or non-finite component.

    Results beyond the range of a long become its largest or smallest value.
    """
    found = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(vector.isNotNull() & ~odd, found)


def rows_of(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column whose lists all have ``width`` numbers, one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def largest(x: np.ndarray) -> float:
    return float(np.abs(x.astype(float)).max(initial=0))


def for_distances(*vectors: np.ndarray) -> list[np.ndarray]:
    """The arrays in the smallest type that holds every squared distance between their rows exactly."""
    bound = 4 * max(map(largest, vectors)) ** 2 * vectors[0].shape[1]
    kind = np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object
    return [v.astype(kind) for v in vectors]


def as_long(x: np.ndarray) -> pa.Array:
    """Whole numbers as longs; what a long can't hold becomes the largest or smallest one."""
    return pa.array((np.clip(x, SMALLEST, LARGEST) if x.dtype == object else x).astype(np.int64))


def lists_of(flat: pa.Array, width: int) -> pa.Array:
    """Lists of ``width`` consecutive values each."""
    return pa.FixedSizeListArray.from_arrays(flat, width).cast(pa.list_(flat.type))


def wide_rows(x: np.ndarray) -> pa.Array:
    """Rows of whole numbers as lists of decimals of 38 digits."""
    flat = x.ravel()
    flat = pa.array([Decimal(v) for v in flat], WIDE) if x.dtype == object else pa.array(flat).cast(WIDE)
    return lists_of(flat, x.shape[1])


def long_sum(column: str) -> Column:
    """Sum of a column of longs; what a long can't hold becomes the largest one."""
    return F.least(F.sum(F.col(column).cast("decimal(28,0)")), F.lit(LARGEST).cast("decimal(38,0)")).cast("long")


def group_sums(vectors: np.ndarray, group: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups that occur, the sum of their (weighted) vectors and their weight."""
    weight = np.ones(len(vectors), dtype=np.int64) if weight is None else weight
    kind = object if largest(vectors) * float(weight.sum()) >= 2**62 else np.int64
    found, which = np.unique(group, return_inverse=True)
    sums, counts = np.zeros((len(found), vectors.shape[1]), dtype=kind), np.zeros(len(found), dtype=np.int64)
    np.add.at(sums, which, vectors.astype(kind) * weight[:, None])
    np.add.at(counts, which, weight)
    return found, sums, counts


def group_means(partial: DataFrame, keys: list[str]) -> dict[tuple, list[int]]:
    """Floor of the mean of each group, from rows with ``keys``, ``n`` and ``sums``.

    The number of groups is bounded by the model they make, not by the data.
    """
    each = partial.select(*keys, "n", F.posexplode("sums").alias("place", "share"))
    rows = each.groupBy(*keys, "place").agg(F.sum("n").alias("n"), F.sum("share").alias("total")).collect()
    means: dict[tuple, list[int]] = {}
    for r in sorted(rows, key=lambda r: r["place"]):
        means.setdefault(tuple(r[k] for k in keys), []).append(int(r["total"]) // r["n"])
    return means
