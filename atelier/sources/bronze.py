"""Reading bronze tables and landing new rows into them.

A bronze folder holds one Parquet table per source (``raw_clients.parquet``,
``raw_erp_sales.parquet``, ...). Business columns are text; the loader adds
``_ingestion_ts``, ``_source_file`` and ``_batch_id``.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.parsing import to_int, to_timestamp

LINEAGE = ("_ingestion_ts", "_source_file", "_batch_id")

BRONZE_COLUMNS = {
    "raw_clients": "client_id raison_sociale type_client siret adresse code_postal ville pays telephone "
    "email contact_principal date_creation",
    "raw_produits": "produit_id nom_produit categorie sous_categorie reference prix_catalogue_ht unite_vente "
    "poids_kg fournisseur_id actif",
    "raw_erp_finance": "transaction_id date_transaction type_transaction client_id montant_ht montant_tva "
    "montant_ttc devise compte_comptable centre_cout description statut date_modification",
    "raw_erp_bilans": "bilan_id annee_fiscale type_bilan poste_comptable libelle montant devise date_cloture",
    "raw_erp_operations": "ordre_fabrication_id produit_id ligne_production quantite_prevue quantite_produite "
    "date_debut date_fin statut operateur commentaire date_modification",
    "raw_supply_chain": "commande_fournisseur_id fournisseur_id produit_id quantite prix_unitaire date_commande "
    "date_livraison_prevue date_livraison_reelle statut entrepot_destination date_modification",
    "raw_process_sanitaire": "controle_id ligne_production type_controle date_controle resultat mesure_valeur "
    "mesure_unite seuil_min seuil_max operateur commentaire",
    "raw_erp_sales": "commande_id client_id date_commande date_livraison statut_commande montant_total_ht "
    "remise_pct commercial_id canal_vente date_modification",
    "raw_sales_lines": "ligne_id commande_id produit_id quantite prix_unitaire_ht remise_ligne_pct "
    "montant_ligne_ht",
    "raw_json_orders": "order_payload source_system received_at",
    "raw_mails": "mail_id expediteur destinataire sujet corps date_envoi pieces_jointes",
    "raw_iot_stream": "event_id capteur_id type_mesure valeur unite timestamp_capteur ligne_production zone "
    "qualite_signal",
}

# The two numeric fields of a sensor event; every other field is text.
DOUBLE_FIELDS = {"valeur", "qualite_signal"}


def bronze_schema(name: str) -> str:
    """Declared DDL schema of a bronze table: text business columns plus lineage."""
    fields = [
        f"{c} {'DOUBLE' if name == 'raw_iot_stream' and c in DOUBLE_FIELDS else 'STRING'}"
        for c in BRONZE_COLUMNS[name].split()
    ]
    fields += ["_ingestion_ts TIMESTAMP", "_source_file STRING", "_batch_id STRING"]
    return ", ".join(fields)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the library's semantics rely on.

    Timestamps without a zone are read as UTC and calendar parts are taken in
    UTC; adaptive execution re-plans joins and coalesces shuffle partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def cluster_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input (at least two waves of the cores) and adaptive execution coalesces
    them to the advisory size; file splits match that size; a partition more
    than five times the median and over 1 GiB is split as skewed.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 << 30),
        "spark.sql.session.timeZone": "UTC",
    }


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one whole bronze table with its declared schema.

    The declared schema is given to the reader, so no file footer is read to
    infer it; a declared column missing from older files reads as NULL.
    """
    prepare_session(spark)
    path = os.path.join(folder, f"{name}.parquet")
    if name in BRONZE_COLUMNS:
        return spark.read.schema(bronze_schema(name)).parquet(path)
    return spark.read.parquet(path)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for the tables a job writes.

    Uses the shared folder named by ``spark.checkpoint.dir``. Only a session
    that runs in one process may leave it unset: a fresh local folder is made
    and registered for it. On a cluster, executors would not see one another's
    files there, so an unset folder is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="atelier-")
        # Later calls find the folder through the context: Spark lets no running session change the setting.
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return os.path.join(base, *parts) if parts else base


def land_bronze(df: DataFrame, source: str, batch_id: str, as_of: str) -> DataFrame:
    """Turn business columns into text and add the three lineage columns.

    Text and nulls stay as they are; doubles become plain digits without an exponent.
    """
    from atelier.functions.text import plain_number

    lineage = {"_ingestion_ts", "_source_file", "_batch_id"}
    as_text = {name: plain_number(F.col(name)) if kind == "double" else F.col(name).cast("string") for name, kind in df.dtypes}
    cols = [text.alias(name) for name, text in as_text.items() if name not in lineage]
    return df.select(
        *cols,
        F.lit(as_of).cast("timestamp").alias("_ingestion_ts"),
        F.lit(source).alias("_source_file"),
        F.lit(batch_id).alias("_batch_id"),
    )


def load_incremental(raw: DataFrame, since: str = "1900-01-01", column: str = "date_modification") -> DataFrame:
    """Rows changed at or after ``since``; NULL or unparsable change times are not landed.

    On a source whose change time is typed (a JDBC table), the predicate is a
    plain comparison that the source receives as a pushed-down filter; on text
    extracts the text is read as a timestamp first.
    """
    typ = dict(raw.dtypes)[column]
    bound = F.lit(since).cast("timestamp")
    if typ.startswith("timestamp") or typ == "date":
        return raw.where(F.col(column) >= bound)
    return raw.where(to_timestamp(column) >= bound)


def changed_order_lines(lines: DataFrame, orders: DataFrame, since: str = "1900-01-01") -> DataFrame:
    """Every order line whose order (matched as integers) changed since ``since``.

    A left-semi join keeps each line once however often its order changed.
    """
    changed = load_incremental(orders, since).select(to_int("commande_id").alias("__cid")).where("__cid IS NOT NULL")
    return lines.join(changed, to_int(lines["commande_id"]) == changed["__cid"], "left_semi")


def load_snapshot_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int = 4,
    properties: dict | None = None,
) -> DataFrame:
    """Read a whole source table over JDBC in ``num_partitions`` parallel range reads.

    The bounds only shape the ranges (rows outside them are still read by the
    first and last range). Land the result with ``land_bronze`` and a
    warehouse write to replace the bronze copy, or append it for sources that
    keep history.
    """
    reader = spark.read.format("jdbc").options(
        url=url,
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=str(lower_bound),
        upperBound=str(upper_bound),
        numPartitions=str(num_partitions),
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
