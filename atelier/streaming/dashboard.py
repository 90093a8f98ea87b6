"""Live dashboard tiles over the landed sensor events.

Each tile is a trailing time range ending at ``as_of`` with no upper bound
(device clocks running ahead stay in), run as a batch query over the
dashboard event table. Duplicated arrivals count, as they do on the live
dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.streaming.sensors import EVENT_FIELDS, event_time

DEFAULT_AS_OF = "2026-12-01 00:00:00"
# Gauge marks of the temperature tile: green, orange and red.
TEMPERATURE_MARKS = (100, 150, 200)


def trailing(events: DataFrame, minutes: int, as_of: str) -> DataFrame:
    """Events whose time is strictly after ``as_of`` − ``minutes``; unparsable times are excluded."""
    since = F.lit(as_of).cast("timestamp") - F.make_interval(mins=F.lit(minutes))
    return event_time(events).where(F.col("event_ts") > since)


def gauge(events: DataFrame, type_mesure: str, minutes: int = 5, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean value and event count of one measurement type (matched exactly) over the last minutes."""
    df = trailing(events, minutes, as_of).where(F.col("type_mesure") == type_mesure)
    return df.agg(F.avg("valeur").alias("valeur_moyenne"), F.count(F.lit(1)).alias("nb_events"))


def gauge_temperature(events: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return gauge(events, "temperature", 5, as_of)


def gauge_pressure(events: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return gauge(events, "pression", 5, as_of)


def gauge_humidity(events: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return gauge(events, "humidite", 5, as_of)


def minute_timeline(events: DataFrame, as_of: str = DEFAULT_AS_OF, minutes: int = 30) -> DataFrame:
    """Mean value per measurement type (as sent) and minute."""
    df = trailing(events, minutes, as_of)
    return df.groupBy("type_mesure", F.date_trunc("minute", "event_ts").alias("minute")).agg(
        F.avg("valeur").alias("valeur_moyenne")
    )


def count_above_p99(
    events: DataFrame, as_of: str = DEFAULT_AS_OF, minutes: int = 60, accuracy: int = 10000
) -> DataFrame:
    """Events of the last hour strictly above that hour's 99th percentile, all types pooled.

    Two steps over the same hour: an approximate percentile (mergeable
    sketches, no single task holds the hour) and a count joined to that
    one-row result.
    """
    hour = trailing(events, minutes, as_of).where(F.col("valeur").isNotNull()).select("valeur")
    p99 = hour.agg(F.percentile_approx("valeur", 0.99, accuracy).alias("__p99"))
    above = hour.join(F.broadcast(p99), F.col("valeur") > F.col("__p99"), "inner")
    return above.agg(F.count(F.lit(1)).alias("nb_anomalies"))


def zone_heatmap(events: DataFrame, as_of: str = DEFAULT_AS_OF, minutes: int = 15) -> DataFrame:
    """Mean temperature per production line and zone."""
    df = trailing(events, minutes, as_of).where(F.col("type_mesure") == "temperature")
    return df.groupBy("ligne_production", "zone").agg(F.avg("valeur").alias("valeur_moyenne"))


def latest_events(events: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest events by sensor time (unparsable last), ties by event id descending."""
    df = event_time(events)
    order = [F.col("event_ts").desc_nulls_last(), F.col("event_id").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in EVENT_FIELDS if c != "event_id"
    ]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rang"),
        *[c for c in EVENT_FIELDS if c != "timestamp_capteur"],
        F.col("event_ts").alias("timestamp_capteur"),
    ).select(
        "rang",
        "event_id",
        "capteur_id",
        "type_mesure",
        "valeur",
        "unite",
        "timestamp_capteur",
        "ligne_production",
        "zone",
        "qualite_signal",
    )


def tiles_from_minutes(minutes: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Gauges, timeline and heatmap from minute totals: ``as_of`` is the start of a minute.

    Each tile reads the minutes it shows. Returns ``tuile``, the fields that
    tell its rows apart (null where a tile has no such field), the mean and the
    number of events.
    """

    def since(length: int) -> DataFrame:
        start = F.lit(as_of).cast("timestamp") - F.make_interval(mins=F.lit(length))
        return minutes.where((F.col("minute") >= start) & ~((F.col("minute") == start) & F.col("au_debut")))

    fields = {"type_mesure": "string", "minute": "timestamp", "ligne_production": "string", "zone": "string"}

    def tile(name: str, rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        means = rows.groupBy(*keys).agg(
            F.try_divide(F.sum("total"), F.sum("nb_valeurs")).alias("valeur_moyenne"),
            F.coalesce(F.sum("nb_events"), F.lit(0)).cast("bigint").alias("nb_events"),
        )
        shown = [F.col(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in fields.items()]
        return means.select(F.lit(name).alias("tuile"), *shown, "valeur_moyenne", "nb_events")

    out = tile("timeline", since(30), ("type_mesure", "minute"))
    out = out.unionByName(tile("heatmap", since(15).where("type_mesure = 'temperature'"), ("ligne_production", "zone")))
    for kind in ("temperature", "pression", "humidite"):
        out = out.unionByName(tile(f"gauge_{kind}", since(5).where(F.col("type_mesure") == kind), ()))
    return out


def recent_event_documents(events: DataFrame, as_of: str = DEFAULT_AS_OF, ttl_seconds: int = 86400) -> DataFrame:
    """Documents for events of the last ``ttl_seconds``: id ``evt-<event_id>`` and the parsed time."""
    since = F.lit(as_of).cast("timestamp") - F.make_interval(secs=F.lit(ttl_seconds))
    df = event_time(events).where(F.col("event_ts") > since)
    return df.select(
        F.concat(F.lit("evt-"), F.col("event_id")).alias("id"),
        "capteur_id",
        "type_mesure",
        "valeur",
        F.col("event_ts").alias("timestamp_capteur"),
    )
