"""Table maintenance: compaction and Z-order clustering.

Rewrites go to a new folder and readers move to it only after they succeeded. A
failure on one table is logged and reported as a status row; the rest goes on.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATUS_SCHEMA = "table_name STRING, action STRING, status STRING"
DEFAULT_TARGET_ROWS = 1_000_000
# Bits per column in the interleaved Z-order value (64 value ranges per column).
Z_BITS = 6
# Rows from which the value ranges of a table are cut.
SAMPLE_ROWS = 20_000

# Weekly maintenance: tables and the columns they are clustered on.
WEEKLY_TABLES = {
    "fact_marges": ("gold", ("annee", "mois")),
    "fact_ventes": ("gold", ("annee", "mois", "client_id")),
    "fact_production": ("gold", ("annee", "ligne_production")),
    "fact_iot_realtime": ("gold", ("capteur_id", "type_mesure")),
    "clean_iot_measures": ("silver", ("capteur_id", "timestamp_capteur")),
}


def compact(df: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> tuple[DataFrame, int]:
    """The same rows spread evenly over ⌈rows / target_rows⌉ partitions (one file each)."""
    n = df.count()
    files = max(1, math.ceil(n / target_rows))
    return df.repartition(files), files


def table_name_of(path: str) -> str:
    name = path.rstrip("/").split("/")[-1]
    return name[: -len(".parquet")] if name.endswith(".parquet") else name


def compact_table(
    spark: SparkSession, source: str, destination: str, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Rewrite a Parquet table into fewer, larger files at a new path; one status row."""
    name = table_name_of(source)
    try:
        if destination.rstrip("/") == source.rstrip("/"):
            raise ValueError("the destination must differ from the table being read")
        df, _ = compact(spark.read.parquet(source), target_rows)
        df.write.option("maxRecordsPerFile", target_rows).mode("errorifexists").parquet(destination)
        status = "success"
    except Exception:
        log.exception("rewriting %s failed", name)
        status = "failed"
    return spark.createDataFrame([(name, "compact", status)], STATUS_SCHEMA)


def _by_range(value: Column, bounds: list, results: list[int], low: int = 0, high: int | None = None) -> Column:
    """``results[n]`` for a value above ``n`` of the ascending ``bounds``, by binary search; ``results[0]`` for NULL."""
    high = len(bounds) if high is None else high
    if low == high:
        return F.lit(results[low]).cast("bigint")
    middle = (low + high) // 2
    upper = _by_range(value, bounds, results, middle + 1, high)
    return F.when(value > F.lit(bounds[middle]), upper).otherwise(_by_range(value, bounds, results, low, middle))


def z_value(df: DataFrame, cols: Sequence[str], bits: int = Z_BITS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``__z``: the bits of each column's value-range index, interleaved.

    Ranges are cut at the quantiles of ``sample_rows`` rows at most, those whose
    hashes are lowest, so skewed columns get balanced ranges and text is
    compared whole. The sample only shapes the layout; every row is written.
    """
    # The hash is a column of its own: as a sort expression it would be computed at every comparison.
    hashed = df.select(*[df[c] for c in cols], F.xxhash64(*[df[c] for c in df.columns]).alias("__hash"))
    sample = hashed.orderBy("__hash").limit(sample_rows).collect()
    z = F.lit(0).cast("bigint")
    for i, c in enumerate(cols):
        values = sorted(r[c] for r in sample if r[c] is not None)
        bounds = sorted({values[len(values) * k >> bits] for k in range(1, 1 << bits)}) if values else []
        # Each range has its bits in their places already, so a row's range is searched once and not once a bit.
        spread = [sum((n >> bit & 1) << bit * len(cols) + i for bit in range(bits)) for n in range(len(bounds) + 1)]
        z = z.bitwiseOR(_by_range(df[c], bounds, spread))
    return df.withColumn("__z", z)


def cluster(
    df: DataFrame, cols: Sequence[str], files: int | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Rows ordered along several columns at once: range-partitioned and sorted by Z-value
    (within each table partition when the table is partitioned)."""
    files = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    zd = z_value(df, cols)
    keys = [*partition_by, "__z"]
    return zd.repartitionByRange(files, *keys).sortWithinPartitions(*keys).drop("__z")


def cluster_table(
    spark: SparkSession, source: str, destination: str, cols: Sequence[str], files: int | None = None
) -> DataFrame:
    """Z-order rewrite of a Parquet table at a new path; one status row."""
    name = table_name_of(source)
    try:
        df = spark.read.parquet(source)
        cluster(df, cols, files).write.mode("errorifexists").parquet(destination)
        status = "success"
    except Exception:
        log.exception("rewriting %s failed", name)
        status = "failed"
    return spark.createDataFrame([(name, "cluster", status)], STATUS_SCHEMA)


def maintain_tables(
    wh: Warehouse,
    tables: Mapping[str, tuple[str, Sequence[str]]] = WEEKLY_TABLES,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Compact, then cluster each table; its partitioning and its rows stay the same.

    Returns one ``(table_name, action, status)`` row per step. Folders that no
    table points at any more are left to the retention rules of the storage.
    """

    def compacted(name: str) -> DataFrame:
        parts = wh.partition_columns(name)
        # Rebalanced on the partition columns: few, large files per partition.
        return wh.read(name).hint("rebalance", *parts) if parts else compact(wh.read(name), target_rows)[0]

    def clustered(name: str) -> DataFrame:
        files = max(1, math.ceil(wh.read(name).count() / target_rows))
        return cluster(wh.read(name), tables[name][1], files, wh.partition_columns(name))

    rows = []
    for name, (layer, _) in tables.items():
        for action, rewrite in (("compact", compacted), ("cluster", clustered)):
            try:
                wh.store(rewrite(name), layer, name, wh.partition_columns(name), target_rows)
                rows.append((name, action, "success"))
            except Exception:
                log.exception("%s of %s failed", action, name)
                rows.append((name, action, "failed"))
    return wh.spark.createDataFrame(rows, STATUS_SCHEMA)
