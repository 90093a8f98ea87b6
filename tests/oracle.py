"""Run a query on Spark and its SQL statement on DuckDB over the same tables, and compare."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def compare(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows as multisets (empty when equal)."""
    cols, rows = duckdb_rows(folder, sql)
    s_cols = spark_df.columns
    problems = []
    if list(cols) != list(s_cols):
        problems.append(f"columns differ: spark {s_cols} sql {list(cols)}")
        return problems
    s_rows = Counter(tuple(norm(x) for x in r) for r in spark_df.collect())
    d_rows = Counter(tuple(norm(x) for x in r) for r in rows)
    only_s = list((s_rows - d_rows).elements())
    only_d = list((d_rows - s_rows).elements())
    if only_s or only_d:
        problems.append(f"{len(only_s)} rows only in spark, {len(only_d)} only in sql")
        problems += [f"  spark: {r}" for r in only_s[:limit]]
        problems += [f"  sql:   {r}" for r in only_d[:limit]]
    return problems
