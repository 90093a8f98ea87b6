"""The plant sensor stream: decoding, landing, tumbling statistics, alerts and grading.

Events are nine-field JSON records (``valeur`` and ``qualite_signal`` doubles,
the rest text). The same DataFrame functions serve a streaming source
(``readStream``) and a batch replay of the landed table, so a stream's final
result can be checked against the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atelier.functions.parsing import normalize_code, to_timestamp
from atelier.plans.silver import passes_signal_filter

EVENT_FIELDS = (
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
EVENT_SCHEMA = (
    "event_id STRING, capteur_id STRING, type_mesure STRING, valeur DOUBLE, unite STRING, "
    "timestamp_capteur STRING, ligne_production STRING, zone STRING, qualite_signal DOUBLE"
)
TUMBLING_STATS = (
    "window_start TIMESTAMP, window_end TIMESTAMP, capteur_id STRING, type_mesure STRING, "
    "ligne_production STRING, zone STRING, valeur_moyenne DOUBLE, valeur_min DOUBLE, valeur_max DOUBLE, "
    "nb_mesures BIGINT"
)
STAT_KEYS = ("capteur_id", "type_mesure", "ligne_production", "zone")

# Warning and critical limits per sensor family and measurement type.
SENSOR_LIMITS = [
    ("PROD", "temperature", 150.0, 180.0),
    ("PROD", "pression", 300.0, 400.0),
    ("PROD", "humidite", 85.0, 95.0),
    ("STOCK", "temperature", 30.0, 40.0),
    ("LABO", "temperature", 25.0, 30.0),
]


def decode_events(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode JSON event messages (e.g. from a message broker) against the fixed schema."""
    return messages.select(F.from_json(F.col(value_col).cast("string"), EVENT_SCHEMA).alias("e")).select("e.*")


def read_sensor_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """A stream of landed event files with the nine fields and the arrival lineage."""
    schema = EVENT_SCHEMA + ", _ingestion_ts TIMESTAMP, _source_file STRING, _batch_id STRING"
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def landed_events(events: DataFrame) -> DataFrame:
    """Events with a value, a sensor id and signal quality strictly above 50, nine fields unchanged.

    Redelivered and repeated events stay, once per arrival.
    """
    return passes_signal_filter(events).select(*EVENT_FIELDS)


def event_time(events: DataFrame, col: str = "timestamp_capteur", out: str = "event_ts") -> DataFrame:
    """Add the event time read as a UTC timestamp; unparsable text is NULL."""
    return events.withColumn(out, to_timestamp(col))


def tumbling_stats(
    events: DataFrame, size: str = "5 minutes", watermark: str | None = "10 minutes", prefilter: bool = False
) -> DataFrame:
    """Unrounded mean, min, max and count per sensor, type, line and zone per tumbling window.

    On a stream the watermark bounds the state: windows are finalised once
    the watermark passes their end and events later than that may be dropped.
    """
    df = landed_events(events) if prefilter else events
    df = event_time(df).where(F.col("event_ts").isNotNull())
    if watermark and df.isStreaming:
        df = df.withWatermark("event_ts", watermark)
    g = df.groupBy(F.window("event_ts", size).alias("w"), *STAT_KEYS).agg(
        F.avg("valeur").alias("valeur_moyenne"),
        F.min("valeur").alias("valeur_min"),
        F.max("valeur").alias("valeur_max"),
        F.count(F.lit(1)).alias("nb_mesures"),
    )
    return g.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *STAT_KEYS,
        "valeur_moyenne",
        "valeur_min",
        "valeur_max",
        "nb_mesures",
    )


SINKS = ("bronze", "dashboard", "minutes", "stats")


def minute_totals(events: DataFrame) -> DataFrame:
    """Sum and counts of each minute, type, line and zone; totals of several batches simply add up.

    Events at the very start of a minute are kept apart (``au_debut``), since a
    trailing time range leaves them out.
    """
    minute = F.date_trunc("minute", "event_ts")
    keys = [minute.alias("minute"), (minute == F.col("event_ts")).alias("au_debut"), "type_mesure", "ligne_production", "zone"]
    totals = [F.sum("valeur").alias("total"), F.count("valeur").alias("nb_valeurs"), F.count("*").alias("nb_events")]
    return event_time(events).where("event_ts IS NOT NULL").groupBy(*keys).agg(*totals)


def route_stream(
    stream: DataFrame, root: str, available_now: bool = True, prefilter_stats: bool = False
) -> StreamingQuery:
    """Fill all ``SINKS`` under ``root`` from one stream of events.

    ``bronze`` gets the filtered events with their lineage, ``dashboard`` the same
    events with their nine fields, ``minutes`` their totals, and ``stats`` each window's statistics once, when
    the watermark passes its end; they count unfiltered events unless
    ``prefilter_stats`` is set.

    One query has one source and one checkpoint. Each micro-batch is computed once
    and written to folders of its own, so a batch that is repeated after a restart
    replaces its rows and adds nothing.
    """
    stats = tumbling_stats(stream, prefilter=prefilter_stats)
    landed = passes_signal_filter(stream)

    def packed(df: DataFrame, name: str, other: str, other_schema: str) -> DataFrame:
        return df.select(F.struct(*df.columns).alias(name), F.lit(None).cast(other_schema).alias(other))

    def kind(df: DataFrame) -> str:
        return df.schema.simpleString()

    both = packed(landed, "event", "window", kind(stats)).unionByName(packed(stats, "window", "event", kind(landed)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        events = batch.where("event IS NOT NULL").select("event.*")
        windows = batch.where("window IS NOT NULL").select("window.*")
        for name, rows in zip(SINKS, (events, events.select(*EVENT_FIELDS), minute_totals(events), windows)):
            rows.write.mode("overwrite").parquet(f"{root}/{name}/_batch={batch_id}")
        batch.unpersist()

    writer = both.writeStream.outputMode("append").foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", f"{root}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_sink(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows that ``route_stream`` has written to one of its ``SINKS``."""
    return spark.read.parquet(f"{root}/{name}").drop("_batch")


def open_windows(spark: SparkSession, root: str) -> DataFrame:
    """Statistics so far of the windows that aren't closed, read from the state of a stopped ``route_stream``."""
    state = spark.read.format("statestore").load(f"{root}/_checkpoint").select("key.*", "value.*")
    # Names repeat in the state, so its columns are taken by their places: mean's sum and count, min, max, count.
    state = state.toDF("w", *STAT_KEYS, "total", "n", "valeur_min", "valeur_max", "nb_mesures")
    mean = F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("valeur_moyenne")
    return state.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *STAT_KEYS, mean, "valeur_min", "valeur_max", "nb_mesures"
    )


def read_tumbling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of all windows of a stopped ``route_stream``: the closed ones as written, the others so far."""
    return read_sink(spark, root, "stats").unionByName(open_windows(spark, root))


# --- alerts and grading ------------------------------------------------------


def iso_utc_text(ts: F.Column) -> F.Column:
    """ISO-8601 UTC text: seconds, then ``.ffffff`` when microseconds are non-zero, then ``+00:00``."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.date_format(ts, "SSSSSS"))).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("+00:00"))


def build_alerts(anomalies: DataFrame, ts_col: str = "timestamp_detection") -> DataFrame:
    """One alert per anomaly with a deterministic id; works on a batch or a stream."""
    ts = F.col(ts_col)
    return anomalies.select(
        F.concat(
            F.lit("ALT-"), F.coalesce(F.col("capteur_id"), F.lit("")), F.lit("-"), F.date_format(ts, "yyyyMMddHHmmss")
        ).alias("alert_id"),
        "capteur_id",
        F.coalesce(F.col("severite"), F.lit("info")).alias("severite"),
        iso_utc_text(ts).alias("horodatage"),
        F.lit("notification_envoyee").alias("action"),
    )


def sensor_limits(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        SENSOR_LIMITS, "famille STRING, type_mesure STRING, seuil_warning DOUBLE, seuil_critical DOUBLE"
    )


def grade_by_threshold(events: DataFrame, limits: DataFrame) -> DataFrame:
    """Grade each event against its family's warning and critical limits.

    The limits table has one row per family and type, so it is broadcast; on a
    stream this is a stream-static join and the result equals the batch one.
    """
    e = events.select(
        "event_id",
        "capteur_id",
        F.split_part(F.col("capteur_id"), F.lit("-"), F.lit(2)).alias("famille"),
        normalize_code("type_mesure").alias("type_mesure"),
        "valeur",
    )
    j = e.join(F.broadcast(limits), ["famille", "type_mesure"], "left")
    v = F.col("valeur")
    niveau = (
        F.when(F.col("seuil_critical").isNull(), F.lit(None).cast("string"))
        .when(v >= F.col("seuil_critical"), "critical")
        .when(v >= F.col("seuil_warning"), "warning")
        .otherwise("normal")
    )
    return j.select(
        "event_id", "capteur_id", "famille", "type_mesure", "valeur", "seuil_warning", "seuil_critical",
        niveau.alias("niveau"),
    )
