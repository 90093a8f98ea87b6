"""Datasets across domains against plain Python over the cleaned tables."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from atelier.plans import from_bronze as B


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_daily_kpis(spark, folder):
    revenue, orders, yields, anomalies, days = Counter(), defaultdict(set), defaultdict(list), Counter(), set()
    for r in B.clean_transactions(spark, folder).where("type_transaction = 'facture'").collect():
        revenue[r.date_transaction] += r.montant_ht or 0
        days.add(r.date_transaction)
    for r in B.clean_orders(spark, folder).selectExpr("date(date_commande) d", "commande_id").collect():
        orders[r.d].add(r.commande_id)
    for r in B.clean_production(spark, folder).selectExpr("date(date_debut) d", "taux_rendement t").collect():
        yields[r.d] += [r.t] if r.t is not None else []
    for r in B.iqr_anomalies(spark, folder).selectExpr("date(timestamp_detection) d").collect():
        anomalies[r.d] += 1
    days = (days | set(orders) | set(yields) | set(anomalies)) - {None}

    def mean(v):
        return (sum(v) / Decimal(len(v))).quantize(Decimal("0.01"), ROUND_HALF_UP) if v else None

    want = {d: (revenue[d], len(orders[d]), mean(yields[d]), anomalies[d]) for d in days}
    rows = B.daily_kpis(spark, folder).collect()
    assert {r.jour: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


def test_alert_inbox(spark, folder):
    want = Counter((("iot_anomalie", r.severite, str(r.event_id)) for r in B.iqr_anomalies(spark, folder).collect()))
    want.update(("retard_supply", "info", str(r.commande_fournisseur_id))
                for r in B.clean_supply(spark, folder).collect() if (r.retard_jours or 0) > 0)
    want.update(("non_conformite", "info", str(r.controle_id))
                for r in B.clean_sanitary(spark, folder).collect() if r.resultat == "non_conforme")
    rows = B.alert_inbox(spark, folder).collect()
    assert Counter((r.type_alerte, r.severite, r.reference_id) for r in rows) == want
    assert all(r.titre and len(r.titre) <= 200 and r.is_lu is False for r in rows)


def test_model_relationships(spark, folder):
    clients = Counter(r.client_id for r in B.client_dimension(spark, folder).collect())
    products = Counter(r.produit_id for r in B.product_dimension(spark, folder).collect())
    sales = B.sales_fact(spark, folder).collect()
    want = set()
    for name, keys, known in (
        ("rel_marges_clients", [r.client_id for r in B.monthly_margins(spark, folder).collect()], clients),
        ("rel_ventes_clients", [r.client_id for r in sales], clients),
        ("rel_ventes_produits", [r.produit_id for r in sales], products),
    ):
        for key, n in Counter(keys).items():
            if key is None or key not in known:
                want.add((name, "null" if key is None else "orphan", key, n))
        want |= {(name, "repeated", k, n) for k, n in known.items() if n > 1 and k is not None}
    rows = B.check_model_relationships(spark, folder).collect()
    assert set(map(tuple, rows)) == want and len(rows) == len(want)


def test_alert_stream_equals_batch(spark, folder):
    want = Counter(map(tuple, B.build_alerts(spark, folder).collect()))
    assert Counter(map(tuple, B.sensor_alerts_stream(spark, folder).collect())) == want
