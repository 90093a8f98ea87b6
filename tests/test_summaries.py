"""Stored summaries against the same figures computed from all rows."""

import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F

from atelier.plans import from_bronze, refresh, summaries
from atelier.plans.gold import group_quartiles
from atelier.sources.warehouse import Warehouse
from atelier.streaming import dashboard, sensors


def test_quartiles_of_days_equal_those_of_all_readings(spark, small):
    job = refresh.Job(spark, small, Warehouse(spark, tempfile.mkdtemp(prefix="atelier-quartiles-")))
    readings = from_bronze.clean_readings(spark, small).where("valeur IS NOT NULL")
    want = {(r.capteur_id, r.type_mesure): (r.q1, r.q3) for r in group_quartiles(readings, list(summaries.SENSOR), "valeur").collect()}
    for _ in range(2):
        got = {(r.capteur_id, r.type_mesure): (r.q1, r.q3) for r in refresh.quartile_refresh(job).collect()}
        assert got == want


def test_client_sets_merge_exactly(spark):
    # Sales are made up for the test.
    rows = [(2025, 1, 7), (2025, 1, 7), (2025, 2, 7), (2025, 2, 40_000), (2025, 5, None), (2025, 6, None), (2025, 6, -3),
            (2026, 1, 0), (2026, 1, 2**31 - 1), (2026, 12, -(2**31))]
    sales = spark.createDataFrame(rows, "annee INT, mois INT, client_id INT")
    found = summaries.active_clients(summaries.monthly_client_sets(sales)).collect()

    def count(year, quarter, month):
        return len({c for y, m, c in rows if y == year and quarter in (None, (m + 2) // 3) and month in (None, m)})

    assert len(found) == 2 + 4 + 6
    assert all(r.nb_clients_actifs == count(r.annee, r.trimestre, r.mois) for r in found)


def test_tiles_from_minutes_equal_those_of_all_events(spark):
    # Events are made up for the test; some lie on the edges of the tiles' ranges.
    times = ["23:29:59.999", "23:30:00", "23:30:00.001", "23:45:00", "23:45:01", "23:54:59", "23:55:00", "23:55:00.5", "23:59:59", "bad"]
    rows = [(str(i), "CAPT-PROD-000001", kind, v, "x", f"2026-11-30T{t}Z", line, "A", 90.0)
            for i, t in enumerate(times) for kind, line, v in (("temperature", "L01", float(i)), ("pression", None, None), ("temperature", "L02", 1.5))]
    events = spark.createDataFrame(rows, sensors.EVENT_SCHEMA)
    halves = [sensors.minute_totals(events.where(F.col("event_id") % 2 == i)) for i in (0, 1)]
    tiles = {}
    for r in dashboard.tiles_from_minutes(halves[0].unionByName(halves[1])).collect():
        tiles.setdefault(r.tuile, set()).add((r.type_mesure, r.minute, r.ligne_production, r.zone, r.valeur_moyenne, r.nb_events))
    for kind, gauge in (("temperature", dashboard.gauge_temperature), ("pression", dashboard.gauge_pressure), ("humidite", dashboard.gauge_humidity)):
        mean, n = gauge(events).first()
        assert tiles[f"gauge_{kind}"] == {(None, None, None, None, mean, n)}
    timeline = {(r.type_mesure, r.minute, None, None, r.valeur_moyenne) for r in dashboard.minute_timeline(events).collect()}
    assert {t[:5] for t in tiles["timeline"]} == timeline and dt.datetime(2026, 11, 30, 23, 30) in {t[1] for t in timeline}
    heatmap = {(r.ligne_production, r.zone): r.valeur_moyenne for r in dashboard.zone_heatmap(events).collect()}
    found = {t[2:4]: t[4] for t in tiles["heatmap"]}
    assert found.keys() == heatmap.keys() and all(math.isclose(found[k], heatmap[k]) for k in found)
