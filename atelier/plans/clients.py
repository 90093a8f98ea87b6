"""Clients through time: the versions of their master data and how long they keep ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.operators.dedup import conform, require_not_null
from atelier.plans.silver import client_values

CLIENT_HISTORY = (
    "client_id INT, raison_sociale STRING, type_client STRING, ville STRING, pays STRING, "
    "valide_du TIMESTAMP, valide_au TIMESTAMP, est_courant BOOLEAN"
)
CLIENT_RETENTION = (
    "cohorte DATE, mois_depuis INT, nb_clients BIGINT, nb_actifs BIGINT, "
    "taux_retention_pct DECIMAL(5,2), ca_ht DECIMAL(22,2)"
)
# A change in any of these starts a new version of a client.
TRACKED = ("raison_sociale", "type_client", "ville", "pays")


def client_history(raw: DataFrame) -> DataFrame:
    """Name, type, city and country of each client with the period in which they held.

    Rows without a valid client id or name are ignored. Rows of one client follow each
    other by landing time; of rows landed together the one with the larger batch id
    counts, then the one with the larger raw values. Periods of a client neither
    overlap nor leave gaps, and a return to earlier values starts a new version.
    """
    others = [c for c in raw.columns if c not in ("_ingestion_ts", "_batch_id")]
    rank = F.struct("_batch_id", *others).alias("rank")
    rows = require_not_null(client_values(raw, F.col("_ingestion_ts"), rank), "client_id", "raison_sociale")
    landed = rows.groupBy("client_id", "_ingestion_ts").agg(F.max(F.struct("rank", *TRACKED)).alias("row"))
    values = F.struct(*[F.col(f"row.{c}").alias(c) for c in TRACKED])
    landed = landed.select("client_id", F.col("_ingestion_ts").alias("valide_du"), values.alias("now"))
    by_time = Window.partitionBy("client_id").orderBy("valide_du")
    # The first row has no predecessor: its name is never null, so it differs from null.
    starts = landed.withColumn("before", F.lag("now").over(by_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    versions = starts.withColumn("valide_au", F.lead("valide_du").over(by_time))
    return conform(
        versions.select("*", "now.*", F.col("valide_au").isNull().alias("est_courant")), CLIENT_HISTORY
    )


def client_retention(orders: DataFrame, as_of: str) -> DataFrame:
    """How many of each month's new clients order again in each later month, and for how much.

    A client's cohort is the month of their first order before ``as_of``; orders of any
    status count. Every cohort has a row for each month up to the day before ``as_of``,
    months without orders included.
    """
    month = F.trunc("date_commande", "month")
    monthly = (
        orders.where(F.col("date_commande") < F.lit(as_of).cast("date"))
        .groupBy("client_id", month.alias("mois"))
        .agg(F.coalesce(F.sum("montant_apres_remise"), F.lit(0)).alias("ca"))
        .withColumn("cohorte", F.min("mois").over(Window.partitionBy("client_id")))
    )
    since = F.months_between("mois", "cohorte").cast("int").alias("k")
    active = monthly.groupBy("cohorte", since).agg(F.count("*").alias("n"), F.sum("ca").alias("ca"))
    # A cohort's own month has all of its clients; it also yields an empty row for every later month.
    last = F.months_between(F.trunc(F.date_sub(F.lit(as_of).cast("date"), 1), "month"), "cohorte").cast("int")
    months = F.when(F.col("k") == 0, F.sequence(F.lit(0), last)).otherwise(F.array("k"))
    own = F.col("mois_depuis") == F.col("k")
    grid = (
        active.withColumn("mois_depuis", F.explode(months))
        .groupBy("cohorte", "mois_depuis")
        .agg(
            F.max(F.when(F.col("k") == 0, F.col("n"))).alias("nb_clients"),
            F.sum(F.when(own, F.col("n")).otherwise(0)).alias("nb_actifs"),
            F.sum(F.when(own, F.col("ca")).otherwise(0)).alias("ca_ht"),
        )
    )
    share = F.col("nb_actifs").cast("decimal(18,0)") * 100 / F.col("nb_clients").cast("decimal(18,0)")
    return conform(grid.withColumn("taux_retention_pct", F.round(share, 2)), CLIENT_RETENTION)
