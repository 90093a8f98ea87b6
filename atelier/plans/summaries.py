"""Summaries that are stored per day or month and merged for any longer period.

Quantiles come from daily sketches, numbers of distinct clients from monthly sets
of ids. A longer period reads a few summaries instead of all its rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch: it holds as many values exactly, and ranks are off by about 0.0001 of the values beyond that.
SKETCH_SIZE = 65_535
SENSOR = ("capteur_id", "type_mesure")


def daily_sketches(readings: DataFrame, keys: Sequence[str] = SENSOR) -> DataFrame:
    """One sketch of the values of each group and day: ``jour``, the keys, ``valeurs``."""
    day = F.to_date("timestamp_capteur").alias("jour")
    return readings.where("valeur IS NOT NULL").groupBy(day, *keys).agg(F.kll_sketch_agg_double("valeur", SKETCH_SIZE).alias("valeurs"))


def merged_quartiles(sketches: DataFrame, keys: Sequence[str] = SENSOR) -> DataFrame:
    """Number of values and quartiles of each group over all days of ``sketches``."""
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_double("valeurs", SKETCH_SIZE).alias("v"))
    quartiles = F.kll_sketch_get_quantile_double("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    found = merged.select(*keys, F.kll_sketch_get_n_double("v").alias("nb_mesures"), quartiles.alias("q"))
    return found.select(*keys, "nb_mesures", *[F.col("q")[i].alias(name) for i, name in enumerate(("q1", "mediane", "q3"))])


def monthly_client_sets(sales: DataFrame) -> DataFrame:
    """The clients of each month as bitmaps of their ids, one per range of ids.

    Returns ``annee``, ``mois``, ``plage`` (the range; null stands for sales without
    a client) and ``clients``.
    """
    client = F.col("client_id")
    groups = sales.groupBy("annee", "mois", F.bitmap_bucket_number(client).alias("plage"))
    return groups.agg(F.bitmap_construct_agg(F.bitmap_bit_position(client)).alias("clients"))


def active_clients(sets: DataFrame) -> DataFrame:
    """Exact numbers of distinct clients of every year, quarter and month, from monthly sets.

    Sales without a client count as one more. ``trimestre`` and ``mois`` are null
    where the period is longer.
    """
    none = F.lit(None).cast("int")
    quarter = F.ceil(F.col("mois") / 3).cast("int")
    periods = [("annee", none, none), ("trimestre", quarter, none), ("mois", quarter, F.col("mois"))]
    each = [F.struct(F.lit(p).alias("periode"), q.alias("trimestre"), m.alias("mois")) for p, q, m in periods]
    spread = sets.select("annee", "plage", "clients", F.explode(F.array(*each)).alias("p")).select("annee", "p.*", "plage", "clients")
    period = ["periode", "annee", "trimestre", "mois"]
    merged = spread.groupBy(*period, "plage").agg(F.bitmap_count(F.bitmap_or_agg("clients")).alias("n"))
    count = F.sum(F.when(F.col("plage").isNull(), 1).otherwise(F.col("n")))
    return merged.groupBy(*period).agg(count.alias("nb_clients_actifs"))
