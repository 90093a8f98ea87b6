"""Stream jobs against their batch form: decoding, alerts and threshold grading on a stream."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from atelier.plans.from_bronze import _lake
from atelier.streaming import sensors


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"atelier-{prefix}-")


def test_decode_events_reads_the_nine_fields(spark):
    # Event messages are made up for the test.
    msgs = spark.createDataFrame(
        [('{"event_id": "1", "capteur_id": "CAPT-PROD-000001", "type_mesure": "temperature", "valeur": 120.5, '
          '"unite": "celsius", "timestamp_capteur": "2026-11-30T10:00:00.000Z", "ligne_production": "L01", '
          '"zone": "A", "qualite_signal": 80}',),
         ("not json",)],
        "value STRING",
    )
    rows = sensors.decode_events(msgs).collect()
    assert rows[0].valeur == 120.5 and rows[0].qualite_signal == 80.0 and rows[0].zone == "A"
    assert rows[1].event_id is None


def _run_to_end(df, path, chk):
    q = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", chk)
    q.trigger(availableNow=True).start().awaitTermination()


def test_alerts_and_grades_on_a_stream_equal_the_batch(spark, small):
    out = _fresh("stream-jobs")
    lake = _lake(spark, small)
    anomalies = lake.iqr_anomalies
    anomalies.write.parquet(f"{out}/anomalies")
    stream = spark.readStream.schema(anomalies.schema).parquet(f"{out}/anomalies")
    _run_to_end(sensors.build_alerts(stream), f"{out}/alerts", f"{out}/chk_a")
    got = sorted(map(tuple, spark.read.parquet(f"{out}/alerts").collect()), key=repr)
    want = sorted(map(tuple, sensors.build_alerts(anomalies).collect()), key=repr)
    assert got == want

    raw = lake.raw("raw_iot_stream")
    raw.write.parquet(f"{out}/events")
    events = sensors.landed_events(spark.readStream.schema(raw.schema).parquet(f"{out}/events"))
    _run_to_end(sensors.grade_by_threshold(events, sensors.sensor_limits(spark)), f"{out}/grades", f"{out}/chk_g")
    got = sorted(map(tuple, spark.read.parquet(f"{out}/grades").collect()), key=repr)
    want = sorted(
        map(tuple, sensors.grade_by_threshold(sensors.landed_events(raw), sensors.sensor_limits(spark)).collect()),
        key=repr,
    )
    assert got == want


def test_late_events_behind_the_watermark_may_be_dropped_but_others_count(spark):
    out = _fresh("watermark")
    schema = sensors.EVENT_SCHEMA + ", _ingestion_ts TIMESTAMP, _source_file STRING, _batch_id STRING"
    base = dt.datetime(2026, 11, 30, 10, 0, 0)

    def batch(rows, name):
        data = [(str(i), "CAPT-PROD-000001", "temperature", v, "celsius", t, "L01", "A", 90.0, base, "f", name)
                for i, (v, t) in enumerate(rows)]
        spark.createDataFrame(data, schema).write.mode("append").parquet(f"{out}/src")

    def run():
        stream = sensors.read_sensor_stream(spark, f"{out}/src", max_files=1)
        query = sensors.route_stream(stream, f"{out}/sinks")
        query.awaitTermination()
        return query

    batch([(1.0, "2026-11-30T10:01:00Z"), (3.0, "2026-11-30T10:02:00Z")], "b1")
    assert len(run().lastProgress["sources"]) == 1
    # A clock far ahead moves the watermark; the next on-time window still counts in full.
    batch([(5.0, "2026-11-30T11:00:00Z")], "b2")
    batch([(7.0, "2026-11-30T11:01:00Z"), (100.0, "2026-11-30T10:03:00Z")], "b3")
    run()
    stats = {r.window_start: r for r in sensors.read_tumbling_stats(spark, f"{out}/sinks").collect()}
    first = stats[dt.datetime(2026, 11, 30, 10, 0)]
    assert first.nb_mesures in (2, 3) and first.valeur_min == 1.0
    late = stats[dt.datetime(2026, 11, 30, 11, 0)]
    assert late.nb_mesures == 2 and late.valeur_moyenne == 6.0

    def sinks():
        return {name: sorted(map(tuple, sensors.read_sink(spark, f"{out}/sinks", name).collect()), key=repr) for name in sensors.SINKS}

    # Only the first window is closed, and it is written once; the other is still in the state.
    before = sinks()
    assert {name: len(rows) for name, rows in before.items()} == {"bronze": 5, "dashboard": 5, "minutes": 5, "stats": 1}
    # A batch that was written but not committed is repeated after a restart.
    commits = f"{out}/sinks/_checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(f"{commits}/{last}")
    os.remove(f"{commits}/.{last}.crc")
    run()
    assert sinks() == before
    assert len(sensors.read_tumbling_stats(spark, f"{out}/sinks").collect()) == 2


def test_files_out_of_order_give_the_batch_result(spark, small):
    from atelier.plans import from_bronze

    out = _fresh("unordered")
    raw = _lake(spark, small).raw("raw_iot_stream")
    newest_first = raw.repartitionByRange(7, F.col("_ingestion_ts").desc())
    newest_first.write.parquet(f"{out}/raw_iot_stream.parquet")
    columns = ["window_start", *sensors.STAT_KEYS, "valeur_min", "valeur_max", "nb_mesures"]
    got = from_bronze.stream_tumbling_stats(spark, out)
    assert got.columns == sensors.tumbling_stats(raw).columns
    want = sensors.tumbling_stats(raw).select(*columns, F.round("valeur_moyenne", 6))
    got = got.select(*columns, F.round("valeur_moyenne", 6))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
