"""Rejected records, client history and retention, web order lines, forecast replay and line conditions."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from oracle import compare

from atelier.functions.json_orders import validate_json_orders, web_order_lines
from atelier.plans import from_bronze as B
from atelier.plans import tracking_sql
from atelier.plans.clients import client_history
from atelier.plans.forecast import forecast_accuracy, replayed_forecasts
from atelier.plans.line_conditions import work_order_conditions
from atelier.sources.bronze import bronze_schema

STATEMENTS = {
    "rejected_records": tracking_sql.REJECTED_RECORDS,
    "client_history": tracking_sql.CLIENT_HISTORY,
    "client_retention": tracking_sql.CLIENT_RETENTION,
    "work_order_conditions": tracking_sql.WORK_ORDER_CONDITIONS,
    "iot_anomaly_summary": tracking_sql.IOT_ANOMALY_SUMMARY,
}


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_against_sql(spark, folder, name):
    assert compare(getattr(B, name)(spark, folder), folder, STATEMENTS[name]) == []


def test_rejected_and_clean_rows_make_up_all_keys(spark, folder):
    rejected = Counter(r.table_name for r in B.rejected_records(spark, folder).collect())
    lake = B._lake(spark, folder)
    for table, key, clean in (
        ("raw_clients", "client_id", lake.clean_clients),
        ("raw_erp_sales", "commande_id", lake.clean_orders),
        ("raw_sales_lines", "ligne_id", lake.clean_order_lines),
        ("raw_process_sanitaire", "controle_id", lake.clean_sanitary),
    ):
        assert rejected[table] + clean.count() == lake.raw(table).select(key).distinct().count(), table


def _clients(spark, rows):
    """Client rows of (id, name, city, day landed, batch)."""
    full = [
        (i, name, "distributeur", None, None, None, city, "FR", None, None, None, None, datetime(2026, 1, day), "f", batch)
        for i, name, city, day, batch in rows
    ]
    return spark.createDataFrame(full, bronze_schema("raw_clients"))


def test_client_history_of_returning_values_and_ties(spark):
    raw = _clients(spark, [
        ("7", "Abel", "Lens", 1, "a"),
        ("07", " abel ", "Lens", 2, "a"),
        ("7", "Abel", None, 3, "a"),
        ("7", "Abel", "Nice", 4, "a"),
        ("7", "Abel", "Lens", 4, "b"),
        ("7", "Abel", "Lens", 4, "b"),
        ("7", None, "Paris", 5, "a"),
        ("x", "Nobody", "Paris", 5, "a"),
    ])
    rows = client_history(raw).orderBy("valide_du").collect()
    day = lambda n: datetime(2026, 1, n)
    assert [(r.client_id, r.ville, r.valide_du, r.valide_au, r.est_courant) for r in rows] == [
        (7, "Lens", day(1), day(3), False), (7, None, day(3), day(4), False), (7, "Lens", day(4), None, True)
    ]
    assert client_history(raw.limit(0)).count() == 0


def test_web_order_lines(spark, folder):
    lake = B._lake(spark, folder)
    raw = lake.raw("raw_json_orders")
    valid = {r.order_payload for r in validate_json_orders(raw).where("valid").collect()}
    prices = defaultdict(list)
    for r in lake.clean_products.collect():
        prices[r.produit_id].append(r.prix_catalogue_ht)
    newest = {}
    for r in raw.collect():
        if r.order_payload in valid:
            order_id = json.loads(r.order_payload)["order_id"]
            key = (r.source_system, None if order_id is None else str(order_id), order_id is None and r.order_payload)
            newest[key] = max(newest.get(key, ()), (r._ingestion_ts, r._batch_id, r.order_payload))
    want = Counter()
    for (source, order_id, _), (_, _, payload) in newest.items():
        for n, item in enumerate(json.loads(payload)["items"], 1):
            item = item if isinstance(item, dict) else {}
            sku = item.get("sku") if isinstance(item.get("sku"), str) else None
            qty = item.get("qty") if type(item.get("qty")) is int else None
            number = int(sku[3:]) if sku and sku.startswith("RF-") and sku[3:].isdecimal() else None
            known = [p for p in prices.get(number, []) if p is not None]
            price = min(known) if known else None
            value = qty * price if qty is not None and price is not None else None
            want[source, order_id, n, sku, qty, number if number in prices else None, price, value] += 1
    rows = B.web_order_lines(spark, folder).collect()
    fields = "source_system order_id ligne_no sku quantite produit_id prix_catalogue_ht montant_catalogue_ht".split()
    assert Counter(tuple(r[f] for f in fields) for r in rows) == want and want


def test_web_order_line_values_of_other_types(spark):
    items = '[{"sku":"RF-002001","qty":3},{"sku":"RF-2001 ","qty":3.0},{"sku":5,"qty":"3"},{"qty":null},7,{"sku":"RF-9","qty":-2}]'
    payload = '{"order_id":null,"client_id":1,"order_date":"2025-01-02","items":%s}' % items
    at = datetime(2026, 1, 1)
    raw = spark.createDataFrame([(payload, None, None, at, "f", b) for b in "ab"], bronze_schema("raw_json_orders"))
    products = spark.createDataFrame([(2001, Decimal("2.50")), (2001, Decimal("2.00"))], "produit_id INT, prix_catalogue_ht DECIMAL(10,2)")
    rows = web_order_lines(raw, products).orderBy("ligne_no").collect()
    assert [(r.sku, r.quantite, r.produit_id, r.montant_catalogue_ht) for r in rows] == [
        ("RF-002001", 3, 2001, Decimal("6.00")), ("RF-2001 ", None, None, None), (None, None, None, None),
        (None, None, None, None), (None, None, None, None), ("RF-9", -2, None, None),
    ]


def _month(d: date, k: int) -> date:
    n = d.year * 12 + d.month - 1 + k
    return date(n // 12, n % 12 + 1, 1)


def test_replayed_forecasts(spark):
    """A series with a gap, replayed with numpy's least squares."""
    rng = np.random.default_rng(5)
    months = [_month(date(2022, 1, 1), k) for k in range(40) if k != 30]
    y = dict(zip(months, (1000 + 20 * np.arange(39) + rng.normal(0, 50, 39)).tolist()))
    y[months[35]] = 0.0
    want = {}
    for n in range(23, len(months)):
        seen = months[: n + 1]
        t = np.array([(d.year - seen[0].year) * 12 + d.month - seen[0].month for d in seen])
        v = np.array([y[d] for d in seen])
        slope, base = np.polyfit(t, v, 1)
        rest = v - base - slope * t
        season = {m: rest[[d.month == m for d in seen]].mean() for m in range(1, 13)}
        spread = 1.2816 * np.std(rest - [season[d.month] for d in seen], ddof=1)
        for k in range(1, 13):
            d = _month(seen[-1], k)
            if d in y:
                p = base + slope * (t[-1] + k) + season[d.month]
                want["trend_seasonal_v1", k, seen[-1]] = (p, p - spread, p + spread, y[d])
                if k <= 3:
                    want["moyenne_mobile_3m", k, seen[-1]] = (v[-3:].mean(), v[-3:].mean() * 0.9, v[-3:].mean() * 1.1, y[d])
    series = spark.createDataFrame([*y.items(), (None, 5.0)], "ds DATE, ca_net_ht DOUBLE")
    forecasts = replayed_forecasts(series)
    got = {(r.modele_utilise, r.horizon, r.origine): (r.ca_prevu, r.bas, r.haut, r.ca_reel) for r in forecasts.collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k]) for k in want)
    for r in forecast_accuracy(forecasts).collect():
        mine = np.array([v for (m, k, _), v in want.items() if (m, k) == (r.modele_utilise, r.horizon)])
        p, low, high, actual = mine.T
        off = (np.abs(actual - p) / np.abs(np.where(actual == 0, 1, actual)))[actual != 0].mean() * 100 if actual.any() else None
        assert r.nb_previsions == len(mine)
        assert np.allclose([r.biais_moyen, r.couverture_pct], [(p - actual).mean(), ((low <= actual) & (actual <= high)).mean() * 100])
        assert r.erreur_pct_moyenne == (None if off is None else pytest.approx(off))


def test_backtest_over_tables(spark, small):
    rows = B.forecast_backtest(spark, small).collect()
    assert {r.modele_utilise for r in rows} == {"trend_seasonal_v1", "moyenne_mobile_3m"}
    assert len(rows) == len({(r.modele_utilise, r.horizon) for r in rows}) <= 15


def test_conditions_of_long_short_and_repeated_runs(spark):
    """Every reading against every run, with ends on whole minutes and hours, to the millisecond and over weeks."""
    start = datetime(2026, 3, 1)
    runs = [
        (start, start + timedelta(days=9, hours=5, minutes=3, seconds=7)), (start, start + timedelta(hours=1)),
        (start + timedelta(minutes=59, seconds=59.5), start + timedelta(hours=2, seconds=0.25)),
        (start + timedelta(seconds=10), start + timedelta(seconds=20)), (start, start), (start + timedelta(1), start), (start, None),
    ]
    orders = [(n, 1, " l01\t", a, b, "termine", None) for n, (a, b) in enumerate(runs)] + [(1, 1, "L01", *runs[1], "termine", None)]
    rng = np.random.default_rng(3)
    times = [start + timedelta(seconds=s) for s in (0, 10, 20, 20.001, 3600, 3599.5, 7200.25, 7200.251)]
    times += [start + timedelta(seconds=float(s)) for s in rng.integers(-9999, 900000, 300)]
    readings = [(f"CAPT-{'PROD' if n % 3 else 'LABO'}-1", "t", float("nan") if n % 17 == 5 else float(n), t, "L01", n % 11 == 3)
                for n, t in enumerate(times)] + [(None, "t", 1.0, start, "L01", False), ("CAPT", "t", 1.0, start, None, False)]
    production = spark.createDataFrame(
        orders, "ordre_fabrication_id INT, produit_id INT, ligne_production STRING, date_debut TIMESTAMP, "
        "date_fin TIMESTAMP, statut STRING, taux_rendement DECIMAL(12,2)")
    read = spark.createDataFrame(
        readings, "capteur_id STRING, type_mesure STRING, valeur DOUBLE, timestamp_capteur TIMESTAMP, "
        "ligne_production STRING, is_anomalie BOOLEAN")
    want = Counter()
    for n, _, _, a, b, _, _ in orders:
        met = defaultdict(list)
        for sensor, _, v, t, line, odd in readings:
            if b and a <= t <= b and line:
                met[sensor and sensor.split("-")[1]].append(None if odd or v != v else v)
        for family, values in met.items():
            fair = [v for v in values if v is not None]
            want[n, family, len(values), len(values) - len(fair), min(fair, default=None), max(fair, default=None),
                 round(sum(fair) / len(fair), 6) if fair else None] += 1
    rows = work_order_conditions(production, read).collect()
    assert Counter(
        (r.ordre_fabrication_id, r.famille, r.nb_mesures, r.nb_implausibles, r.valeur_min, r.valeur_max,
         None if r.valeur_moyenne is None else round(r.valeur_moyenne, 6)) for r in rows
    ) == want
    assert {r.ligne_production for r in rows} == {"L01"}
