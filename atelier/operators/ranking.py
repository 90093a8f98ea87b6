"""Global ranks and row numbers without a single-partition window.

A window with no ``partitionBy`` sends every row to one task. These operators
instead cut the value range into buckets at approximate quantiles (one
distributed aggregate), rank inside each bucket with a partitioned window,
and add the row count of all earlier buckets, which is a list of at most
``buckets`` numbers. Ties always share a bucket because the bucket is a
function of the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _boundaries(df: DataFrame, col: str, buckets: int) -> list[float]:
    """Sorted distinct approximate quantiles of a numeric column (driver gets ``buckets`` numbers)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.select(F.percentile_approx(F.col(col).cast("double"), probs, 10000).alias("q")).first()
    qs = row["q"] if row is not None and row["q"] is not None else []
    return sorted(set(q for q in qs if q is not None))


def _bucket_of(col: str, bounds: list[float]):
    """Index of the bucket of a value: the number of boundaries strictly below it."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < F.col(col).cast("double")))


def _offsets(counts: DataFrame, key: str, value: str, ascending: bool) -> dict[int, int]:
    """Rows before each bucket, from a per-bucket count list of bounded size."""
    rows = sorted(((r[key], r[value]) for r in counts.collect()), reverse=not ascending)
    out, acc = {}, 0
    for k, n in rows:
        out[k] = acc
        acc += n
    return out


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result as Parquet under the session's checkpoint
    folder and read it back: lineage is cut, later actions do not recompute
    it, and reads of it are columnar with pruning and pushed-down filters."""
    import uuid

    from atelier.sources.bronze import work_dir

    path = work_dir(df.sparkSession, "_materialized", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _lookup(mapping: dict[int, int], key_col: str):
    if not mapping:
        return F.lit(0).cast("bigint")
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
    return F.coalesce(F.element_at(m, F.col(key_col)), F.lit(0).cast("bigint"))


def percent_rank_desc(df: DataFrame, value: str, out: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``percent_rank`` over all rows by ``value`` descending, NULLs last, ties sharing a rank.

    rank = 1 + rows with a greater value (NULL rows: 1 + non-NULL rows);
    percent rank = (rank − 1) / (n − 1), or 0 when n is 1. The input is
    written once; its distinct values are counted from that copy (partial
    aggregation collapses a hot value) and ranked per value-range bucket, then
    joined back on the value.
    """
    df = materialize(df)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    ranked = _bucketed_ranks(counts, value, buckets)
    pr = F.when(F.col("__total") <= 1, F.lit(0.0)).otherwise(
        (F.col("__rank") - 1).cast("double") / (F.col("__total") - 1).cast("double")
    )
    joined = df.join(ranked, df[value].eqNullSafe(ranked[value]), "left").drop(ranked[value])
    return joined.withColumn(out, pr).drop("__rank", "__total")


def _bucketed_ranks(counts: DataFrame, value: str, buckets: int) -> DataFrame:
    """Ranks of distinct values cut into value ranges: a window per range plus the
    row count of all ranges holding greater values (a list of ``buckets`` numbers)."""
    bounds = _boundaries(counts.where(F.col(value).isNotNull()), value, buckets)
    bucket = F.when(F.col(value).isNull(), F.lit(-1)).otherwise(_bucket_of(value, bounds))
    bucketed = counts.withColumn("__b", bucket)
    sizes = {r["__b"]: r["__bn"] for r in bucketed.groupBy("__b").agg(F.sum("__n").alias("__bn")).collect()}
    total = sum(sizes.values())
    # Descending order with NULLs last: larger-value ranges first, the NULL range (-1) last.
    order = sorted((b for b in sizes if b >= 0), reverse=True) + ([-1] if -1 in sizes else [])
    before, acc = {}, 0
    for b in order:
        before[b] = acc
        acc += sizes[b]
    w = Window.partitionBy("__b").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.select(
        value,
        (F.lit(1) + _lookup(before, "__b") + F.coalesce(F.sum("__n").over(w), F.lit(0))).cast("bigint").alias("__rank"),
        F.lit(total).cast("bigint").alias("__total"),
    )


def global_row_number(df: DataFrame, order: str, out: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Number all rows from 1 in ascending ``order`` (NULLs first); equal values
    take consecutive numbers in an unspecified order.

    Rows are numbered per value range plus the row count of earlier ranges.
    """
    df = materialize(df)
    bounds = _boundaries(df.where(F.col(order).isNotNull()), order, buckets)
    bucket = F.when(F.col(order).isNull(), F.lit(-1)).otherwise(_bucket_of(order, bounds))
    b = df.withColumn("__b", bucket)
    counts = b.groupBy("__b").agg(F.count(F.lit(1)).alias("__bn"))
    before = _offsets(counts, "__b", "__bn", ascending=True)
    w = Window.partitionBy("__b").orderBy(F.col(order).asc_nulls_first(), *[F.col(c) for c in df.columns if c != order])
    return b.withColumn(out, (_lookup(before, "__b") + F.row_number().over(w)).cast("int")).drop("__b")


def add_surrogate_key(df: DataFrame, name: str, grain: list[str] | None = None, buckets: int = 4096) -> DataFrame:
    """A unique, repeatable BIGINT id numbered from 1.

    Rows are spread over ``buckets`` by a hash of their grain, numbered inside
    each bucket in grain order, and offset by the sizes of earlier buckets.
    The offsets come from a table of at most ``buckets`` rows, broadcast to the
    numbering; the same rows always get the same ids, whatever the input
    partitioning. The rows are written first, so that they are computed once
    and both the sizes and the numbers come from the same ones.
    """
    grain = list(grain or df.columns)
    df = materialize(df)
    b = df.withColumn("__b", F.pmod(F.xxhash64(*[F.col(c) for c in grain]), F.lit(buckets)).cast("int"))
    counts = b.groupBy("__b").agg(F.count(F.lit(1)).alias("__bn"))
    earlier = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__b", F.coalesce(F.sum("__bn").over(earlier), F.lit(0)).cast("bigint").alias("__off"))
    order = [F.col(c).asc_nulls_first() for c in grain] + [F.col(c) for c in df.columns if c not in grain]
    numbered = b.withColumn("__rn", F.row_number().over(Window.partitionBy("__b").orderBy(*order)))
    return (
        numbered.join(F.broadcast(offsets), "__b", "inner")
        .withColumn(name, F.col("__off") + F.col("__rn").cast("bigint"))
        .drop("__b", "__rn", "__off")
    )
