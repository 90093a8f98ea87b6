"""ERP records that cleaning drops: what is wrong with them, and whether an older version is sound."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.parsing import to_date, to_decimal, to_int, to_timestamp

# What each table needs for a row to pass cleaning; the first column is the table's key.
REQUIRED = {
    "raw_clients": {"client_id": to_int, "raison_sociale": F.col},
    "raw_produits": {"produit_id": to_int, "nom_produit": F.col},
    "raw_erp_finance": {"transaction_id": to_int, "montant_ht": lambda c: to_decimal(c, 12, 2)},
    "raw_erp_bilans": {"bilan_id": to_int, "montant": lambda c: to_decimal(c, 15, 2)},
    "raw_erp_operations": {"ordre_fabrication_id": to_int, "statut": F.col},
    "raw_supply_chain": {"commande_fournisseur_id": to_int, "date_commande": to_date},
    "raw_process_sanitaire": {"controle_id": to_int, "date_controle": to_timestamp},
    "raw_erp_sales": {"commande_id": to_int, "client_id": to_int},
    "raw_sales_lines": {"ligne_id": to_int, "quantite": lambda c: F.when(to_int(c) > 0, to_int(c))},
}


def rejected_rows(raw: DataFrame, table: str) -> DataFrame:
    """The newest row of each key text that cleaning drops, whole as JSON, with the columns that fail.

    One aggregate finds the newest row (the greatest in the order of versions, where
    nulls come last) and whether any row of the key is sound, so a key repeated in a
    large share of the table is reduced before the shuffle. Null keys are one record.
    """
    key, *_ = REQUIRED[table]
    failed = F.array_compact(
        F.array(*[F.when(read(c).isNull(), F.lit(c)) for c, read in REQUIRED[table].items()])
    )
    order = ["_ingestion_ts", "_batch_id"]
    order += [c for c in raw.columns if c != key and c not in order]
    newest = raw.select(key, F.struct(*order).alias("version"), failed.alias("failed")).groupBy(key).agg(
        F.max(F.struct("version", "failed")).alias("newest"), F.bool_or(F.size("failed") == 0).alias("recoverable")
    )
    row = F.struct(*[F.col(c) if c == key else F.col(f"newest.version.{c}").alias(c) for c in raw.columns])
    return newest.where(F.size("newest.failed") > 0).select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("row_key"),
        F.col("newest.failed").alias("failed_columns"),
        "recoverable",
        F.to_json(row, {"ignoreNullFields": "false"}).alias("record"),
    )


def rejected_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rejected rows of all given bronze tables, stacked."""
    return reduce(DataFrame.unionByName, [rejected_rows(raw, name) for name, raw in tables.items()])
