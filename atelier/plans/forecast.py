"""Trend plus yearly seasonality forecast of monthly revenue, for one or many series.

Per series: a least-squares line of revenue on the month index, a mean
residual per calendar month, and a band of ±1.2816 residual standard
deviations (80%). Everything is a window aggregate partitioned by the series,
so thousands of series (one per category, client, ...) fit in the same few
shuffles as one, each series in one task (a series holds one row per month).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MODEL_NAME = "trend_seasonal_v1"
HORIZON = 12
# Two-sided 80% normal quantile.
Z_80 = 1.2816

FORECAST_COLUMNS = (
    "date_forecast DATE, horizon_mois INT, annee_cible INT, mois_cible INT, categorie_produit STRING, "
    "ca_prevu DOUBLE, ca_reel DOUBLE, ecart_pct DOUBLE, intervalle_confiance_bas DOUBLE, "
    "intervalle_confiance_haut DOUBLE, modele_utilise STRING"
)


def seasonal_forecast(
    series: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON, label: str | None = "tous"
) -> DataFrame:
    """Fitted history and ``horizon`` future months for every series.

    ``series`` has ``ds`` (month start), ``ca_net_ht`` and the ``keys``; a NULL
    month is excluded. With no keys the category column is ``label``.

    The future months are generated from each series' last row in the same
    pass; every fitted quantity is then a window aggregate over the series (or
    the series and calendar month), which ignores the empty revenue of future
    rows. So the series is read once, and the future rows pick up their
    month's seasonal mean without a join.
    """
    keys = list(keys)
    obs = series.where(F.col("ds").isNotNull()).select(*keys, "ds", F.col("ca_net_ht").cast("double").alias("y"))
    per_series = Window.partitionBy(*keys) if keys else Window.partitionBy()
    # The last observed row of each series also yields the ``horizon`` future
    # rows (offset 1..horizon, no revenue); every other row yields itself.
    obs = obs.withColumn("__last", F.max("ds").over(per_series))
    offsets = F.when(F.col("ds") == F.col("__last"), F.sequence(F.lit(0), F.lit(horizon))).otherwise(
        F.array(F.lit(0))
    )
    rows = obs.select(*keys, "ds", "y", F.explode(offsets).alias("__k"))
    rows = rows.select(
        *keys,
        F.add_months("ds", F.col("__k")).alias("ds"),
        F.when(F.col("__k") == 0, F.col("y")).alias("y"),
    )
    rows = rows.withColumn("t", F.months_between("ds", F.min("ds").over(per_series)).cast("int"))
    slope = F.coalesce(F.regr_slope("y", "t").over(per_series), F.lit(0.0))
    icpt = F.coalesce(F.regr_intercept("y", "t").over(per_series), F.avg("y").over(per_series))
    rows = rows.withColumn("__trend", icpt + slope * F.col("t")).withColumn("__m", F.month("ds"))
    per_month = Window.partitionBy(*keys, "__m")
    rows = rows.withColumn(
        "ca_prevu", F.col("__trend") + F.coalesce(F.avg(F.col("y") - F.col("__trend")).over(per_month), F.lit(0.0))
    )
    rows = rows.withColumn(
        "__s", F.coalesce(F.stddev_samp(F.col("y") - F.col("ca_prevu")).over(per_series), F.lit(0.0))
    )
    p, y = F.col("ca_prevu"), F.col("y")
    band = F.lit(Z_80) * F.col("__s")
    cat = [F.col(k) for k in keys] if keys else [F.lit(label).cast("string").alias("categorie_produit")]
    return rows.select(
        *cat,
        F.col("ds").alias("date_forecast"),
        F.lit(horizon).alias("horizon_mois"),
        F.year("ds").alias("annee_cible"),
        F.month("ds").alias("mois_cible"),
        p.alias("ca_prevu"),
        y.alias("ca_reel"),
        F.when((p != 0) & y.isNotNull(), F.round((y - p) / p * 100, 2)).alias("ecart_pct"),
        (p - band).alias("intervalle_confiance_bas"),
        (p + band).alias("intervalle_confiance_haut"),
        F.lit(MODEL_NAME).alias("modele_utilise"),
    )


MOVING_AVERAGE = "moyenne_mobile_3m"
MOVING_AVERAGE_MONTHS = 3
# The moving average's band, as a share of the forecast on either side.
MOVING_AVERAGE_BAND = 0.1
# Months of history, the origin included, that a replayed forecast needs.
MIN_HISTORY = 24


def replayed_forecasts(series: DataFrame) -> DataFrame:
    """Every forecast that both sales models would have made at the end of each past month.

    ``series`` has one row per month (``ds``, ``ca_net_ht``) and is read twice; null months
    are excluded. A month with at least 23 earlier ones is an origin: the models see the
    months up to it, as a series of their own. Forecasts for months without an actual are left out.
    """
    months = series.where("ds IS NOT NULL").select("ds", F.col("ca_net_ht").cast("double").alias("ca_net_ht"))
    in_order = Window.orderBy("ds")
    last = in_order.rowsBetween(1 - MOVING_AVERAGE_MONTHS, 0)
    numbered = months.select("*", F.row_number().over(in_order).alias("n"), F.avg("ca_net_ht").over(last).alias("mean"))
    # Each month belongs to the history of its own and of every later origin.
    later = F.collect_list(F.when(F.col("n") >= MIN_HISTORY, F.col("ds"))).over(
        in_order.rowsBetween(0, Window.unboundedFollowing)
    )
    histories = numbered.withColumn("later", later).select("ds", "ca_net_ht", F.explode("later").alias("origine"))
    seasonal = seasonal_forecast(histories, keys=("origine",)).where("date_forecast > origine").select(
        "modele_utilise", "origine", F.col("date_forecast").alias("mois_prevu"), "ca_prevu",
        F.col("intervalle_confiance_bas").alias("bas"), F.col("intervalle_confiance_haut").alias("haut"),
    )
    ahead = F.explode(F.sequence(F.lit(1), F.lit(MOVING_AVERAGE_MONTHS)))
    moving = numbered.where(F.col("n") >= MIN_HISTORY).select("ds", "mean", ahead.alias("k")).select(
        F.lit(MOVING_AVERAGE).alias("modele_utilise"),
        F.col("ds").alias("origine"),
        F.add_months("ds", F.col("k")).alias("mois_prevu"),
        F.col("mean").alias("ca_prevu"),
        (F.col("mean") * (1 - MOVING_AVERAGE_BAND)).alias("bas"),
        (F.col("mean") * (1 + MOVING_AVERAGE_BAND)).alias("haut"),
    )
    actual = months.select(F.col("ds").alias("mois_prevu"), F.col("ca_net_ht").alias("ca_reel"))
    horizon = F.months_between("mois_prevu", "origine").cast("int").alias("horizon")
    return seasonal.unionByName(moving).join(actual, "mois_prevu").select(
        "modele_utilise", horizon, "origine", "mois_prevu", "ca_prevu", "bas", "haut", "ca_reel"
    )


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Error, bias and coverage of replayed forecasts by model and months ahead; nothing is rounded."""
    y, p = F.col("ca_reel"), F.col("ca_prevu")
    return forecasts.groupBy("modele_utilise", "horizon").agg(
        F.count("*").alias("nb_previsions"),
        F.avg(F.when(y != 0, F.abs(y - p) / F.abs(y) * 100)).alias("erreur_pct_moyenne"),
        F.avg(p - y).alias("biais_moyen"),
        F.avg(F.when(y.between(F.col("bas"), F.col("haut")), 100.0).otherwise(0.0)).alias("couverture_pct"),
    )
