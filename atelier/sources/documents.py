"""Exports of JSON documents for the document store.

Documents are written as JSON lines, one folder per partition key, replacing
the previous export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLIENT_DOCUMENT = (
    "id STRING, client_id INT, raison_sociale STRING, type_client STRING, categorie_abc STRING, "
    "ca_cumule_ht DECIMAL(22,2)"
)


def client_documents(client_dim: DataFrame) -> DataFrame:
    """One profile per client row: id ``client-`` + the id zero-padded to at least 3 digits."""
    return client_dim.select(
        F.concat(F.lit("client-"), F.format_string("%03d", F.col("client_id"))).alias("id"),
        "client_id",
        "raison_sociale",
        "type_client",
        "categorie_abc",
        "ca_cumule_ht",
    )


def write_documents(docs: DataFrame, path: str, partition_key: str) -> None:
    """Write JSON documents in one folder per partition key (a NULL key is its own folder).

    Folders are named by a copy of the key, so every document keeps all fields.
    """
    docs = docs.withColumn("_partition", F.col(partition_key))
    docs.hint("rebalance", "_partition").write.mode("overwrite").partitionBy("_partition").json(path)
