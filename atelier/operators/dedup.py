"""Row-level operators over bronze and silver DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINEAGE_ORDER = ("_ingestion_ts", "_batch_id")


def latest_per_key(df: DataFrame, key: str, order: Iterable[str] = LINEAGE_ORDER) -> DataFrame:
    """Keep the newest version of each raw key.

    Versions are ordered by ``order`` (latest ingestion, then larger batch id)
    and then by every other column in table order, all descending with NULLs
    last, so the kept row never depends on arrival order. Catalyst turns the
    ``row_number() == 1`` filter into a partial ``WindowGroupLimit`` before the
    shuffle, so a key repeated millions of times is reduced map-side.
    """
    order = tuple(order)
    others = [c for c in df.columns if c != key and c not in order]
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in (*order, *others)])
    return df.withColumn("__version", F.row_number().over(w)).where("__version = 1").drop("__version")


def require_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows where any listed column is NULL; empty strings and NaN pass."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with a constant or a Column expression."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v)) for c, v in defaults.items()}
    )


def add_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``annee``, ``mois``, ``trimestre`` and ISO ``semaine`` of a date column."""
    d = F.col(date_col)
    return df.withColumns(
        {"annee": F.year(d), "mois": F.month(d), "trimestre": F.quarter(d), "semaine": F.weekofyear(d)}
    )


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Project to a ``"name TYPE, ..."`` schema, casting each column to its type."""
    cols = []
    for part in _split_schema(schema):
        name, typ = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(typ.strip()).alias(name))
    return df.select(*cols)


def conform_table(df: DataFrame, schema: str, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Apply a table contract: every declared column with its type, ``try_cast`` so a
    value that does not fit becomes NULL, and a default for declared columns the
    input lacks (or NULL when none is given). Extra input columns are dropped."""
    defaults = defaults or {}
    cols = []
    for part in _split_schema(schema):
        name, typ = part.strip().split(" ", 1)
        if name in df.columns:
            c = F.col(name).try_cast(typ.strip())
        else:
            d = defaults.get(name)
            c = (d if isinstance(d, Column) else F.lit(d)).try_cast(typ.strip())
        cols.append(c.alias(name))
    return df.select(*cols)


def _split_schema(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    return parts


def latest_version_sql(table: str, key: str, columns: str) -> str:
    """SQL text selecting the newest version per raw key, with the same order as ``latest_per_key``.

    ``columns`` lists the table's business columns in order; used by the SQL
    checks of the cleaners.
    """
    others = [c for c in columns.split() if c != key] + ["_source_file"]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["_ingestion_ts", "_batch_id", *others])
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS __v "
        f"FROM {table}) WHERE __v = 1)"
    )
