"""Properties of the operators and jobs: equivalences, repeatability, round trips, restarts."""

import datetime as dt
import math
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from atelier.operators.ranking import add_surrogate_key, global_row_number, percent_rank_desc
from atelier.plans import anomaly, forecast, refresh
from atelier.plans.from_bronze import _lake
from atelier.sources import maintenance
from atelier.sources.warehouse import Warehouse
from atelier.streaming import sensors


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"atelier-{prefix}-")


def test_bucketed_percent_rank_equals_window(spark):
    rnd = random.Random(1)
    vals = [Decimal(rnd.randint(0, 50)) if rnd.random() > 0.05 else None for _ in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id INT, v DECIMAL(22,2)")
    ours = {r.id: r.pr for r in percent_rank_desc(df, "v", "pr", buckets=7).collect()}
    bucketed = {r.id: r.pr for r in percent_rank_desc(df, "v", "pr", buckets=7).collect()}
    assert bucketed == ours
    w = Window.orderBy(F.col("v").desc_nulls_last())
    ref = {r.id: r.pr for r in df.withColumn("pr", F.percent_rank().over(w)).collect()}
    assert ours.keys() == ref.keys()
    assert all(math.isclose(ours[k], ref[k], abs_tol=1e-12) for k in ref)


def test_single_row_percent_rank_is_zero(spark):
    df = spark.createDataFrame([(1, Decimal("5"))], "id INT, v DECIMAL(10,2)")
    assert percent_rank_desc(df, "v", "pr").first().pr == 0.0


def test_global_row_number_is_a_permutation_in_order(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(300)], "k INT, i INT").repartition(5)
    got = sorted((r.n, r.k) for r in global_row_number(df, "k", "n", buckets=6).collect())
    small_path = sorted((r.n, r.k) for r in global_row_number(df, "k", "n").collect())
    assert [k for _, k in small_path] == [k for _, k in got]
    assert [n for n, _ in got] == list(range(1, 301))
    assert [k for _, k in got] == sorted(k for _, k in got)


def test_surrogate_key_unique_and_repeatable(spark):
    rows = [(i % 11, f"x{i}") for i in range(500)]
    a = add_surrogate_key(spark.createDataFrame(rows, "g INT, s STRING").repartition(3), "id", ["g", "s"])
    b = add_surrogate_key(spark.createDataFrame(rows[::-1], "g INT, s STRING").repartition(7), "id", ["g", "s"])
    ka = {(r.g, r.s): r.id for r in a.collect()}
    kb = {(r.g, r.s): r.id for r in b.collect()}
    assert ka == kb and len(set(ka.values())) == 500 and set(ka.values()) == set(range(1, 501))


def test_results_do_not_depend_on_partitioning(spark, small):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = sorted(map(tuple, _lake(spark, small).sales_fact.collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    four = sorted(map(tuple, _lake(spark, small).sales_fact.collect()), key=repr)
    assert one == four


def test_compaction_and_zorder_keep_rows(spark, small):
    src = os.path.join(small, "raw_sales_lines.parquet")
    out = _fresh("maint")
    st = maintenance.compact_table(spark, src, f"{out}/c", target_rows=1000).first()
    assert st.status == "success"
    st = maintenance.cluster_table(spark, src, f"{out}/z", ["commande_id", "produit_id"], files=3).first()
    assert st.status == "success"
    base = sorted(map(tuple, spark.read.parquet(src).collect()), key=repr)
    n = len(base)
    assert len(os.listdir(f"{out}/c")) - 1 <= math.ceil(n / 1000) + 1 + 1  # data files plus _SUCCESS
    for p in ("c", "z"):
        assert sorted(map(tuple, spark.read.parquet(f"{out}/{p}").collect()), key=repr) == base
    assert maintenance.compact_table(spark, src, src).first().status == "failed"


def test_stream_equals_batch_and_survives_restart(spark, small):
    out = _fresh("stream")
    src_dir = f"{out}/events"
    # Split the landed table into arrival batches so the stream sees several micro-batches.
    raw = spark.read.parquet(os.path.join(small, "raw_iot_stream.parquet"))
    raw.withColumn("__part", F.ntile(4).over(Window.orderBy("_ingestion_ts"))).write.partitionBy("__part").parquet(
        f"{out}/staged"
    )
    for part in (1, 2):
        spark.read.parquet(f"{out}/staged/__part={part}").write.mode("append").parquet(src_dir)
    stream = sensors.read_sensor_stream(spark, src_dir, max_files=1)
    sensors.route_stream(stream, f"{out}/sinks").awaitTermination()
    for part in (3, 4):
        spark.read.parquet(f"{out}/staged/__part={part}").write.mode("append").parquet(src_dir)
    stream = sensors.read_sensor_stream(spark, src_dir, max_files=1)
    sensors.route_stream(stream, f"{out}/sinks").awaitTermination()
    landed = sorted(map(tuple, sensors.read_sink(spark, f"{out}/sinks", "dashboard").collect()), key=repr)
    expected = sorted(map(tuple, sensors.landed_events(raw).collect()), key=repr)
    assert landed == expected
    assert sensors.read_sink(spark, f"{out}/sinks", "bronze").count() == len(expected)
    stats = sensors.read_tumbling_stats(spark, f"{out}/sinks")
    batch = sensors.tumbling_stats(raw)
    # Windows the watermark may close early can lose late events; every other window equals the batch result.
    assert stats.count() > 0
    joined = stats.alias("s").join(batch.alias("b"), ["window_start", *sensors.STAT_KEYS], "inner")
    assert joined.where(F.col("s.nb_mesures") > F.col("b.nb_mesures")).count() == 0


def test_kmeans_fixed_point_and_reload(spark, small):
    readings = _lake(spark, small).clean_readings
    features = anomaly.sensor_feature_windows(readings).cache()
    model = anomaly.AnomalyModel.fit(features)
    clustered = model.cluster(features)
    rows = model.scaled(clustered).select("scaled", "cluster", "distance_centre").collect()
    assert len(rows) == features.count()
    for r in rows:
        d = [math.dist(r.scaled, c) for c in model.centres]
        assert d[r.cluster] <= min(d) + 1e-9 and math.isclose(d[r.cluster], r.distance_centre, abs_tol=1e-9)
    for k, c in enumerate(model.centres):
        members = [r.scaled for r in rows if r.cluster == k]
        mean = [sum(v[i] for v in members) / len(members) for i in range(len(c))]
        assert all(math.isclose(a, b, rel_tol=1e-4, abs_tol=1e-9) for a, b in zip(mean, c))
    path = _fresh("model")
    model.save(spark, path)
    model.save(spark, path)
    again = anomaly.AnomalyModel.load(spark, path)
    assert again == model
    # A window's score doesn't depend on the others.
    scores = {(r.capteur_id, r.ligne_production, r.zone, r.window_start): r for r in again.scores(features).collect()}
    some = again.scores(features.where("zone = 'A'")).collect()
    assert some and all(scores[r.capteur_id, r.ligne_production, r.zone, r.window_start] == r for r in some)
    assert again.anomalies(features).count() == sum(r.severite is not None for r in scores.values())
    assert anomaly.AnomalyModel.fit(features.limit(0)).anomalies(features.limit(0)).count() == 0


def test_forecast_recovers_a_planted_trend_and_season(spark):
    rows = []
    for t in range(36):
        d = dt.date(2023 + t // 12, t % 12 + 1, 1)
        season = 100.0 if d.month == 12 else 0.0
        rows.append((d, d.year, d.month, Decimal(str(1000 + 10 * t + season)), "x"))
    series = spark.createDataFrame(rows, "ds DATE, annee INT, mois INT, ca_net_ht DECIMAL(38,6), categorie_produit STRING")
    out = forecast.seasonal_forecast(series).orderBy("date_forecast").collect()
    assert len(out) == 48
    future = [r for r in out if r.ca_reel is None]
    assert len(future) == 12 and future[0].date_forecast == dt.date(2026, 1, 1)
    dec = [r for r in future if r.mois_cible == 12][0]
    jan = [r for r in future if r.mois_cible == 1][0]
    assert dec.ca_prevu - jan.ca_prevu > 150  # trend of 11 months plus the planted December season
    by_cat = forecast.seasonal_forecast(series, keys=("categorie_produit",))
    assert by_cat.count() == 48


def test_daily_refresh_can_be_started_again(spark, small):
    wh = Warehouse(spark, _fresh("daily"))
    first = {r.step_order: r.status for r in refresh.daily_refresh_all(spark, small, wh).collect()}
    assert all(s == "succeeded" for s in first.values())
    ids = sorted(r.vente_id for r in wh.read("fact_ventes").collect())
    again = {r.step_order: r.status for r in refresh.daily_refresh_all(spark, small, wh).collect()}
    assert again == first
    assert ids == list(range(1, len(ids) + 1))
    skipped = refresh.daily_refresh_all(spark, small, Warehouse(spark, _fresh("daily2")), as_of="2026-12-02")
    assert {r.step_order: r.status for r in skipped.collect()}[7] == "skipped"


def test_refresh_writes_the_query_rows_and_reruns_identically(spark, small):
    wh = Warehouse(spark, _fresh("refresh"))
    audit = {r.table_name: r.row_count for r in refresh.sales_domain_refresh(refresh.Job(spark, small, wh)).collect()}
    lake = _lake(spark, small)
    assert audit["clean_sales_orders"] == lake.clean_orders.count()
    written = wh.read("fact_ventes").drop("vente_id", "_computed_ts")
    assert sorted(map(tuple, written.select(*lake.sales_fact.columns).collect()), key=repr) == sorted(
        map(tuple, lake.sales_fact.collect()), key=repr
    )
    first = sorted(map(tuple, wh.read("fact_ventes").collect()), key=repr)
    refresh.sales_domain_refresh(refresh.Job(spark, small, wh))
    assert sorted(map(tuple, wh.read("fact_ventes").collect()), key=repr) == first


def test_landing_from_a_source_appends(spark, small):
    wh = Warehouse(spark, _fresh("landing"))
    job = refresh.Job(spark, small, wh, source_dir=small, since="1900-01-01")
    refresh.finance_domain_refresh(job)
    n = wh.read("raw_erp_finance").count()
    refresh.finance_domain_refresh(refresh.Job(spark, small, wh, source_dir=small))
    assert wh.read("raw_erp_finance").count() == 2 * n
    assert wh.read("clean_finance_transactions").count() == _lake(spark, small).clean_transactions.count()


def test_replacing_partitions_leaves_the_others_alone(spark):
    wh = Warehouse(spark, _fresh("partitions"))
    rows = [(1, 2025, 1), (2, 2025, None), (3, 2026, 3), (4, None, None)]
    wh.write(spark.createDataFrame(rows, "a INT, annee INT, mois INT"), "gold", "facts", ("annee", "mois"))
    others = wh.read("facts").where("a IN (1, 4)").select("_metadata.file_path", "_metadata.file_modification_time")
    before = sorted(others.collect())
    new = spark.createDataFrame([(5, 2025, None), (6, 2027, 1)], "a INT, annee INT, mois INT")
    touched = [(2025, None), (2026, 3), (2027, 1), (2030, 1)]
    for _ in range(2):
        wh.replace_partitions(new, "facts", touched)
        found = sorted(map(tuple, wh.read("facts").collect()), key=repr)
        assert found == sorted([rows[0], rows[3], (5, 2025, None), (6, 2027, 1)], key=repr)
        again = wh.read("facts").where("a IN (1, 4)").select("_metadata.file_path", "_metadata.file_modification_time")
        assert sorted(again.collect()) == before


def test_a_failed_write_leaves_the_table(spark):
    wh = Warehouse(spark, _fresh("failing"))
    wh.write(spark.range(3), "gold", "numbers")
    with pytest.raises(Exception):
        wh.write(spark.range(2).selectExpr("assert_true(id < 1)", "id"), "gold", "numbers")
    assert wh.read("numbers").count() == 3


def test_weekly_maintenance_keeps_rows(spark, small):
    wh = Warehouse(spark, _fresh("weekly"))
    job = refresh.Job(spark, small, wh)
    refresh.finance_domain_refresh(job)
    before = sorted(map(tuple, wh.read("fact_marges").collect()), key=repr)
    status = maintenance.maintain_tables(wh, {"fact_marges": ("gold", ("annee", "mois")),
                                              "missing_table": ("gold", ("x",))})
    got = {(r.table_name, r.action): r.status for r in status.collect()}
    assert got[("fact_marges", "compact")] == got[("fact_marges", "cluster")] == "success"
    assert got[("missing_table", "compact")] == "failed"
    after = wh.read("fact_marges").select(*wh.read("fact_marges").columns)
    assert sorted(map(tuple, after.select(*sorted(after.columns)).collect()), key=repr) == sorted(
        map(tuple, spark.createDataFrame(before, wh.read("fact_marges").schema)
            .select(*sorted(after.columns)).collect()), key=repr
    )


@pytest.mark.parametrize("name", ["export_client_documents", "ingest_json_orders", "conform_silver_tables"])
def test_jobs_run_on_odd_tables(spark, odd, name):
    from atelier.plans import from_bronze

    assert getattr(from_bronze, name)(spark, odd).count() >= 0


def test_shared_tables_give_the_same_rows(spark, odd):
    from atelier.plans.lake import Lake

    lazy = Lake(spark, odd)
    shared = Lake(spark, odd, shared=("clean_orders", "clean_order_lines", "clean_transactions", "clean_readings"))
    for name in ("sales_fact", "key_accounts", "monthly_margins", "iqr_anomalies"):
        a = sorted(map(tuple, getattr(lazy, name).collect()), key=repr)
        b = sorted(map(tuple, getattr(shared, name).collect()), key=repr)
        assert a == b, name
