"""Declared NOT NULL rules of the silver tables, checked as data.

Each violation is one row ``(table_name, row_id, column_name, rule)``; the
checked tables are only read. One pass per table: an array of the failing
column names is exploded, so the check is a narrow projection of the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_SCHEMA = "table_name STRING, row_id STRING, column_name STRING, rule STRING"

# Columns declared NOT NULL in each silver table.
NOT_NULL_COLUMNS = {
    "clean_clients": ("raison_sociale", "type_client"),
    "clean_produits": ("nom_produit", "categorie"),
    "clean_finance_transactions": ("date_transaction", "type_transaction", "montant_ht"),
    "clean_bilans_comptables": ("annee_fiscale", "type_bilan", "poste_comptable", "montant"),
    "clean_operations_production": ("produit_id", "ligne_production", "statut"),
    "clean_supply_chain": ("fournisseur_id", "produit_id", "quantite", "date_commande", "statut"),
    "clean_process_sanitaire": ("ligne_production", "type_controle", "date_controle", "resultat"),
    "clean_sales_orders": ("client_id", "date_commande", "statut_commande"),
    "clean_sales_distributions": ("commande_id", "produit_id", "quantite", "prix_unitaire_ht"),
    "clean_iot_measures": ("capteur_id", "type_mesure", "valeur", "unite", "timestamp_capteur"),
}


def not_null_violations(table_name: str, df: DataFrame, columns) -> DataFrame:
    failing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (
        df.select(F.col(df.columns[0]).cast("string").alias("row_id"), failing.alias("__failing"))
        .where(F.size("__failing") > 0)
        .select(
            F.lit(table_name).alias("table_name"),
            "row_id",
            F.explode("__failing").alias("column_name"),
            F.lit("not_null").alias("rule"),
        )
    )


def conform_silver_tables(tables: Mapping[str, DataFrame], rules=NOT_NULL_COLUMNS) -> DataFrame:
    """All NOT NULL violations of the given silver tables."""
    parts = [not_null_violations(name, df, rules[name]) for name, df in tables.items() if name in rules]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
