"""Datasets that join or stack several domains: daily figures, the alert inbox and key checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.aggregates import exact_mean
from atelier.operators.dedup import conform

DAILY_KPIS = (
    "jour DATE, ca_ht DECIMAL(22,2), nb_commandes BIGINT, taux_rendement_moyen DECIMAL(16,2), nb_anomalies BIGINT"
)
ALERT_INBOX = (
    "type_alerte STRING, severite STRING, titre STRING, source_domaine STRING, reference_id STRING, "
    "date_creation TIMESTAMP, is_lu BOOLEAN"
)
TITLE_LENGTH = 200


def daily_kpis(tx: DataFrame, orders: DataFrame, production: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Invoiced revenue, orders, mean production yield and sensor anomalies of each calendar day.

    Each domain is aggregated by day first, so only one row a day and domain meets in
    the last step. Rows without a day count nowhere.
    """
    parts = [
        tx.where("type_transaction = 'facture'")
        .groupBy(F.col("date_transaction").alias("jour"))
        .agg(F.sum("montant_ht").alias("ca_ht")),
        orders.groupBy(F.to_date("date_commande").alias("jour")).agg(
            F.count_distinct("commande_id").alias("nb_commandes")
        ),
        production.groupBy(F.to_date("date_debut").alias("jour")).agg(
            F.round(exact_mean(F.col("taux_rendement"), 2), 2).alias("taux_rendement_moyen")
        ),
        anomalies.groupBy(F.to_date("timestamp_detection").alias("jour")).agg(F.count("*").alias("nb_anomalies")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    days = stacked.where("jour IS NOT NULL").groupBy("jour").agg(
        *[F.max(c).alias(c) for c in ("ca_ht", "nb_commandes", "taux_rendement_moyen", "nb_anomalies")]
    )
    return conform(days.fillna(0, ["ca_ht", "nb_commandes", "nb_anomalies"]), DAILY_KPIS)


def alert_inbox(anomalies: DataFrame, supply: DataFrame, checks: DataFrame) -> DataFrame:
    """One unread alert per sensor anomaly, late supplier delivery and failed sanitary check."""

    def alerts(rows: DataFrame, kind: str, severity, domain: str, key: str, created: str, *title) -> DataFrame:
        text = F.concat_ws(" ", *[F.col(t).cast("string") if t in rows.columns else F.lit(t) for t in title])
        return rows.select(
            F.lit(kind).alias("type_alerte"),
            severity.alias("severite"),
            F.left(text, F.lit(TITLE_LENGTH)).alias("titre"),
            F.lit(domain).alias("source_domaine"),
            F.col(key).cast("string").alias("reference_id"),
            F.col(created).cast("timestamp").alias("date_creation"),
            F.lit(False).alias("is_lu"),
        )

    info = F.lit("info")
    sensor = alerts(anomalies, "iot_anomalie", F.col("severite"), "iot", "event_id", "timestamp_detection",
                    "Anomalie", "type_mesure", "capteur_id")
    late = alerts(supply.where("retard_jours > 0"), "retard_supply", info, "operations", "commande_fournisseur_id",
                  "date_livraison_reelle", "Livraison en retard, jours :", "retard_jours")
    failed = alerts(checks.where("resultat = 'non_conforme'"), "non_conformite", info, "operations", "controle_id",
                    "date_controle", "Contrôle non conforme", "type_controle", "ligne_production")
    return conform(sensor.unionByName(late).unionByName(failed), ALERT_INBOX)


def broken_keys(name: str, fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Keys that break the relationship of a fact to its dimension, with the rows they touch.

    ``null``: fact rows without a key; ``orphan``: a fact key that the dimension lacks;
    ``repeated``: a key on several dimension rows. Both sides are counted by key before they meet.
    """
    used = fact.groupBy(F.col(key).alias("key_value")).agg(F.count("*").alias("row_count"))
    known = dimension.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    problems = (
        used.where("key_value IS NULL").withColumn("problem", F.lit("null")),
        used.where("key_value IS NOT NULL").join(known, "key_value", "left_anti").withColumn("problem", F.lit("orphan")),
        known.where("row_count > 1").withColumn("problem", F.lit("repeated")),
    )
    return reduce(DataFrame.unionByName, problems).select(
        F.lit(name).alias("relationship_name"), "problem", F.col("key_value").cast("int").alias("key_value"), "row_count"
    )
