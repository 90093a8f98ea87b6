"""Parquet tables of one database in Spark's catalogue.

A full write goes to a new folder; the table's name then moves to it, so a failed
write leaves the table as it was. Views are plain ``CREATE VIEW`` statements over
table names and always show the current rows. With a persistent metastore
(``spark.sql.catalogImplementation=hive``) later sessions find the same tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F


def _literal(value) -> str:
    """A partition value in SQL: a number, or anything else as text."""
    if value is None or isinstance(value, int):
        return "null" if value is None else str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


class Warehouse:
    """Tables whose files lie under ``root``; ``layer`` is a table's folder, names are unique across layers."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"atelier_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def partition_columns(self, name: str) -> tuple[str, ...]:
        return tuple(c.name for c in self.spark.catalog.listColumns(self.table(name)) if c.isPartition)

    def write(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (), metrics: dict | None = None
    ) -> dict:
        """Replace a table, or create it.

        Row counts (and any extra ``metrics`` aggregates) are collected with
        ``observe`` during the write itself, so the plan runs once.
        """
        obs = Observation(f"{name}.{uuid.uuid4().hex[:6]}")
        df = df.observe(obs, F.count(F.lit(1)).alias("row_count"), *[c.alias(k) for k, c in (metrics or {}).items()])
        # Rows are clustered by the partition columns, but adaptive execution may
        # split a large partition (one month of a big fact) over tasks.
        self.store(df.hint("rebalance", *partition_by) if partition_by else df, layer, name, partition_by)
        return dict(obs.get)

    def store(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (), max_rows: int = 0) -> None:
        """Write rows as they are dealt to a new folder and point the table at it."""
        path = f"{self.root}/{layer}/{name}/{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", max_rows).partitionBy(*partition_by).parquet(path)
        parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")
        self.spark.sql(f"CREATE TABLE {self.table(name)} ({_columns(df)}) USING parquet {parts} LOCATION '{path}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(self.table(name))

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Add rows to a table, or create it with them."""
        writer = df.write.mode("append").format("parquet")
        writer = writer if self.has(name) else writer.option("path", f"{self.root}/{layer}/{name}/{uuid.uuid4().hex}")
        writer.saveAsTable(self.table(name))

    def replace_partitions(self, df: DataFrame, name: str, touched: Iterable[Row]) -> None:
        """Replace the ``touched`` partitions of a table by ``df``, which has rows of no others.

        Files of other partitions aren't rewritten. A touched partition without
        rows goes from the table.
        """
        columns = self.partition_columns(name)
        place = self.spark.sql(f"DESCRIBE FORMATTED {self.table(name)}").where("col_name = 'Location'").first()["data_type"]
        df = df.select(self.read(name).columns).hint("rebalance", *columns)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(place)
        written = set(map(tuple, df.select(*columns).distinct().collect()))
        for part in map(tuple, touched):
            spec = ", ".join(f"{c} = {_literal(v)}" for c, v in zip(columns, part))
            change = "ADD IF NOT EXISTS" if part in written else "DROP IF EXISTS"
            self.spark.sql(f"ALTER TABLE {self.table(name)} {change} PARTITION ({spec})")
        self.spark.catalog.refreshTable(self.table(name))

    def publish(self, view: str, query: str) -> None:
        """Create or replace a view in the session's current database."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
