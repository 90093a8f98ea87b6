"""Sensor readings seen from the shop floor: conditions during work orders, and the morning's anomalies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.operators.dedup import conform, require_not_null

WORK_ORDER_CONDITIONS = (
    "ordre_fabrication_id INT, produit_id INT, ligne_production STRING, date_debut TIMESTAMP, date_fin TIMESTAMP, "
    "statut STRING, taux_rendement DECIMAL(12,2), famille STRING, type_mesure STRING, nb_mesures BIGINT, "
    "nb_implausibles BIGINT, valeur_moyenne DOUBLE, valeur_min DOUBLE, valeur_max DOUBLE"
)
ANOMALY_SUMMARY = (
    "capteur_id STRING, type_mesure STRING, ligne_production STRING, zone STRING, nb_critical BIGINT, "
    "nb_warning BIGINT, nb_info BIGINT, premiere_detection TIMESTAMP, derniere_detection TIMESTAMP, "
    "nb_mesures BIGINT, taux_anomalie_pct DECIMAL(5,2)"
)
# A minute in microseconds, then how many minutes make an hour and how many hours a day.
MINUTE = 60_000_000
COARSER = (60, 24)


def _line(name: str) -> Column:
    return F.upper(F.btrim(F.col(name), F.lit(" \t")))


def _floor(a: Column, size: int) -> Column:
    return ((a - F.pmod(a, F.lit(size))) / size).cast("bigint")


def _ceil(a: Column, size: int) -> Column:
    return -_floor(-a, size)


def _between(lo: Column, hi: Column) -> Column:
    """The whole numbers from ``lo`` up to but not including ``hi``."""
    return F.when(lo < hi, F.sequence(lo, hi - 1)).otherwise(F.array().cast("array<bigint>"))


def _periods(orders: DataFrame) -> DataFrame:
    """One row per period of an order: whole days, hours and minutes, and the minutes at its ends (level 0).

    A run of any length has few periods: at most 46 hours and 118 minutes beside its whole days.
    """
    start, end = F.unix_micros("date_debut"), F.unix_micros("date_fin")
    first, last = _floor(start, MINUTE), _floor(end, MINUTE)
    ends = F.array_distinct(F.array(F.when(start % MINUTE != 0, first).otherwise(last), last))
    df = orders.withColumns({"ends": ends, "lo1": _ceil(start, MINUTE), "hi1": last})
    parts = ["ends"]
    for level, size in enumerate(COARSER, 1):
        lo, hi = F.col(f"lo{level}"), F.col(f"hi{level}")
        df = df.withColumns({"up": _ceil(lo, size), "down": _floor(hi, size)})
        coarse, up, down = F.col("up") < F.col("down"), F.col("up"), F.col("down")
        none = F.lit(0).cast("bigint")
        df = df.withColumns({
            f"p{level}": F.concat(
                _between(lo, F.when(coarse, up * size).otherwise(hi)), _between(F.when(coarse, down * size).otherwise(hi), hi)
            ),
            f"lo{level + 1}": F.when(coarse, up).otherwise(none),
            f"hi{level + 1}": F.when(coarse, down).otherwise(none),
        })
        parts.append(f"p{level}")
    top = len(COARSER) + 1
    df = df.withColumn(f"p{top}", _between(F.col(f"lo{top}"), F.col(f"hi{top}")))
    parts.append(f"p{top}")
    levels = [F.arrays_zip(F.array_repeat(F.lit(n), F.size(p)).alias("level"), F.col(p).alias("period")) for n, p in enumerate(parts)]
    return df.select(*orders.columns, F.inline(F.concat(*levels)).alias("level", "period"))


def work_order_conditions(production: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings on the line during each work order, by sensor family and measurement type.

    Both ends of an order belong to it. Implausible and non-finite values are counted
    but left out of the mean and the range. An order without both times, or that ends
    before it starts, and a null line match nothing.

    Each order is cut into whole days, hours and minutes, which meet readings summed up
    for the same period; only the minutes at its ends meet single readings. So overlapping
    or very long orders don't multiply readings, and every join is on equal keys.
    ``readings`` is read twice: pass a written table.
    """
    columns = ["ordre_fabrication_id", "produit_id", "ligne_production", "date_debut", "date_fin", "statut", "taux_rendement"]
    orders = production.withColumn("ligne_production", _line("ligne_production")).where("date_debut <= date_fin")
    orders = require_not_null(orders, "ligne_production").groupBy(*columns).agg(F.count("*").alias("copies"))

    value = F.col("valeur")
    finite = ~(F.isnan(value) | F.abs(value).isin(float("inf")))
    fair = F.when(finite & ~F.col("is_anomalie"), value)
    single = require_not_null(readings.withColumn("line", _line("ligne_production")), "line").select(
        "line",
        F.get(F.split("capteur_id", "-"), F.lit(1)).alias("famille"),
        "type_mesure",
        F.lit(0).alias("level"),
        _floor(F.unix_micros("timestamp_capteur"), MINUTE).alias("period"),
        F.col("timestamp_capteur").alias("at"),
        F.lit(1).cast("bigint").alias("n"),
        F.when(fair.isNotNull(), 1).otherwise(0).cast("bigint").alias("n_fair"),
        fair.alias("total"),
        fair.alias("low"),
        fair.alias("high"),
    )
    sums = [F.sum("n").alias("n"), F.sum("n_fair").alias("n_fair"), F.sum("total").alias("total"),
            F.min("low").alias("low"), F.max("high").alias("high")]
    keys = ["line", "famille", "type_mesure"]
    minutes = single.groupBy(*keys, "period").agg(*sums)
    sizes = [reduce(lambda a, b: a * b, COARSER[:n], 1) for n in range(len(COARSER) + 1)]
    levels = F.array(*[
        F.struct(F.lit(n).alias("level"), _floor(F.col("period"), size).alias("bucket"))
        for n, size in enumerate(sizes, 1)
    ])
    summed = (
        minutes.select("*", F.inline(levels)).drop("period").withColumnRenamed("bucket", "period")
        .groupBy(*keys, "level", "period").agg(*sums)
    )
    known = single.unionByName(summed, allowMissingColumns=True)
    cut = _periods(orders).withColumnRenamed("ligne_production", "line")
    met = cut.join(known, ["line", "level", "period"]).where("level > 0 OR at BETWEEN date_debut AND date_fin")
    met = met.withColumnRenamed("line", "ligne_production").groupBy(*columns, "copies", "famille", "type_mesure").agg(*sums)
    result = met.select(
        "*",
        F.col("n").alias("nb_mesures"),
        (F.col("n") - F.col("n_fair")).alias("nb_implausibles"),
        F.when(F.col("n_fair") > 0, F.col("total") / F.col("n_fair")).alias("valeur_moyenne"),
        F.col("low").alias("valeur_min"),
        F.col("high").alias("valeur_max"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))),
    )
    return conform(result, WORK_ORDER_CONDITIONS)


def anomaly_summary(anomalies: DataFrame, readings: DataFrame, as_of: str) -> DataFrame:
    """Anomalies of the 24 hours before ``as_of`` for each sensor and type, with their share of its readings.

    Both inputs are stacked and grouped once, so null sensors, lines and zones form groups too.
    """
    keys = ["capteur_id", "type_mesure", "ligne_production", "zone"]
    end = F.lit(as_of).cast("timestamp")
    stacked = anomalies.select(*keys, F.col("timestamp_detection").alias("at"), "severite").unionByName(
        readings.select(*keys, F.col("timestamp_capteur").alias("at")), allowMissingColumns=True
    )
    found = F.col("severite").isNotNull()
    g = (
        stacked.where((F.col("at") >= end - F.expr("INTERVAL 24 HOURS")) & (F.col("at") < end))
        .groupBy(*keys)
        .agg(
            *[F.count_if(F.col("severite") == s).alias(f"nb_{s}") for s in ("critical", "warning", "info")],
            F.min(F.when(found, F.col("at"))).alias("premiere_detection"),
            F.max(F.when(found, F.col("at"))).alias("derniere_detection"),
            F.count_if(found).alias("n"),
            F.count_if(~found).alias("nb_mesures"),
        )
        .where("n > 0")
    )
    share = F.col("n").cast("decimal(18,0)") * 100 / F.col("nb_mesures").cast("decimal(18,0)")
    return conform(g.withColumn("taux_anomalie_pct", F.round(share, 2)), ANOMALY_SUMMARY)
