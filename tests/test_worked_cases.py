"""Worked cases of the cleaning rules and business formulas, on rows built here.

All names, amounts and payloads below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from atelier.functions.json_orders import parse_json_orders, validate_json_orders
from atelier.plans import gold, measures, silver
from atelier.sources.bronze import BRONZE_COLUMNS, bronze_schema
from atelier.streaming.sensors import build_alerts, landed_events

TS = dt.datetime(2026, 1, 1, 3, 0, 0)


def raw(spark, table, rows):
    """Bronze rows from dicts; missing business columns are NULL, lineage defaults to one batch."""
    cols = BRONZE_COLUMNS[table].split()
    data = []
    for r in rows:
        data.append(
            tuple(r.get(c) for c in cols)
            + (r.get("_ingestion_ts", TS), r.get("_source_file", "f"), r.get("_batch_id", "b1"))
        )
    return spark.createDataFrame(data, bronze_schema(table))


def test_client_name_postcode_country(spark):
    df = silver.clean_clients(raw(spark, "raw_clients", [{"client_id": "1", "raison_sociale": " acme ",
                                                         "code_postal": "750", "type_client": "\tGarage "}]))
    r = df.first()
    assert (r.raison_sociale, r.code_postal, r.pays, r.type_client) == ("ACME", "00750", "France", "\tgarage")


def test_newest_version_without_name_removes_the_key(spark):
    rows = [
        {"client_id": "1", "raison_sociale": "old", "_ingestion_ts": TS},
        {"client_id": "1", "raison_sociale": None, "_ingestion_ts": TS + dt.timedelta(days=1)},
        {"client_id": "7", "raison_sociale": "a"},
        {"client_id": "07", "raison_sociale": "b"},
    ]
    df = silver.clean_clients(raw(spark, "raw_clients", rows))
    assert sorted(r.client_id for r in df.collect()) == [7, 7]


def test_ties_on_ingestion_go_to_the_larger_batch(spark):
    rows = [
        {"client_id": "3", "raison_sociale": "first", "_batch_id": "b1"},
        {"client_id": "3", "raison_sociale": "second", "_batch_id": "b2"},
    ]
    assert silver.clean_clients(raw(spark, "raw_clients", rows)).first().raison_sociale == "SECOND"


def test_product_activity_words(spark):
    rows = [{"produit_id": str(i), "nom_produit": "p", "actif": a} for i, a in enumerate(["yes", "oui", " TRUE ", "0"])]
    got = {r.produit_id: r.is_active for r in silver.clean_products(raw(spark, "raw_produits", rows)).collect()}
    assert got == {0: True, 1: None, 2: True, 3: False}


def test_after_tax_amount_falls_back_to_net_plus_vat(spark):
    rows = [
        {"transaction_id": "1", "montant_ht": "100", "montant_ttc": "x", "montant_tva": "20"},
        {"transaction_id": "2", "montant_ht": "100"},
        {"transaction_id": "3", "montant_ht": "12,50"},
    ]
    got = {r.transaction_id: r.montant_ttc for r in silver.clean_transactions(raw(spark, "raw_erp_finance", rows)).collect()}
    assert got == {1: Decimal("120.00"), 2: Decimal("100.00")}


def test_work_order_duration_and_yield(spark):
    rows = [
        {"ordre_fabrication_id": "1", "statut": "termine", "date_debut": "2025-01-01 08:00:00",
         "date_fin": "2025-01-01 09:30:00", "quantite_prevue": "200", "quantite_produite": "190"},
        {"ordre_fabrication_id": "2", "statut": "termine", "quantite_prevue": "0", "quantite_produite": "5"},
        {"ordre_fabrication_id": "3", "statut": "termine", "date_debut": "2024-09-02 17:27:25",
         "date_fin": "2024-09-02 18:27:43"},
    ]
    got = {r.ordre_fabrication_id: r for r in silver.clean_production(raw(spark, "raw_erp_operations", rows)).collect()}
    assert got[1].duree_heures == Decimal("1.50") and got[1].taux_rendement == Decimal("95.00")
    assert got[2].taux_rendement is None
    assert got[3].duree_heures == Decimal("1.01")  # 1.005 rounds half up


def test_within_limits_is_three_valued(spark):
    rows = [
        {"controle_id": "1", "date_controle": "2025-01-01 00:00:00", "mesure_valeur": "5", "seuil_min": "5", "seuil_max": "9"},
        {"controle_id": "2", "date_controle": "2025-01-01 00:00:00", "mesure_valeur": "5", "seuil_max": "9"},
        {"controle_id": "3", "date_controle": "2025-01-01 00:00:00", "mesure_valeur": "5", "seuil_max": "4"},
    ]
    got = {r.controle_id: r.is_dans_seuils for r in silver.clean_sanitary(raw(spark, "raw_process_sanitaire", rows)).collect()}
    assert got == {1: True, 2: None, 3: False}


def test_line_amount_and_double_discount(spark):
    orders = raw(spark, "raw_erp_sales", [{"commande_id": "1", "client_id": "9", "date_commande": "2025-03-04"}])
    lines = raw(spark, "raw_sales_lines", [{"ligne_id": "1", "commande_id": "1", "produit_id": "5", "quantite": "10",
                                             "prix_unitaire_ht": "100.00", "remise_ligne_pct": "10"}])
    clean_lines = silver.clean_order_lines(lines)
    assert clean_lines.first().montant_ligne_ht == Decimal("900.00")
    o = silver.clean_orders(orders, lines)
    assert o.first().nb_lignes == 1
    clients = spark.createDataFrame([(9, "X", "garage", "C")], "client_id INT, raison_sociale STRING, type_client STRING, categorie_abc STRING")
    products = spark.createDataFrame([(5, "abrasif")], "produit_id INT, categorie STRING")
    f = gold.sales_fact(o, clean_lines, clients, products).first()
    assert (f.ca_brut_ht, f.remise_totale, f.ca_net_ht) == (Decimal("900.00"), Decimal("90"), Decimal("810"))


def test_abc_classes_over_six_clients(spark):
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(["600", "500", "400", "300", "200", "100"])],
                               "client_id INT, ca DECIMAL(22,2)")
    got = [r.categorie_abc for r in gold.abc_classify(df, "ca").orderBy("client_id").collect()]
    assert got == ["A", "A", "B", "C", "C", "C"]


def test_basket_and_loyalty_score(spark):
    orders = spark.createDataFrame(
        [(i, 1, dt.date(2026, 8, 23), Decimal("5000.00")) for i in range(10)],
        "commande_id INT, client_id INT, date_commande DATE, montant_apres_remise DECIMAL(12,2)",
    )
    clients = spark.createDataFrame([(1, "X", "garage", "Paris", "France")],
                                    "client_id INT, raison_sociale STRING, type_client STRING, ville STRING, pays STRING")
    r = gold.client_dimension(clients, orders, "2026-12-01").first()
    assert (r.panier_moyen, r.score_fidelite, r.categorie_abc) == (Decimal("5000.00"), Decimal("4.00"), "A")


def test_margins_ignore_credit_notes(spark):
    tx = spark.createDataFrame(
        [(dt.date(2025, 1, 5), "facture", 1, Decimal("1000.00")), (dt.date(2025, 1, 6), "avoir", 1, Decimal("200.00"))],
        "date_transaction DATE, type_transaction STRING, client_id INT, montant_ht DECIMAL(12,2)",
    )
    r = gold.monthly_margins(tx).first()
    assert (r.chiffre_affaires_ht, r.cout_revient, r.marge_brute, r.marge_nette) == (
        Decimal("1000.00"), Decimal("650.0000"), Decimal("350.0000"), Decimal("297.500000"))
    assert (r.marge_brute_pct, r.marge_nette_pct) == (Decimal("35.00"), Decimal("29.75"))


def test_balance_sheet_variation(spark):
    sheets = spark.createDataFrame(
        [(1, 2021, "actif", "100", "a", Decimal("-100"), "EUR", None), (2, 2022, "actif", "100", "a", Decimal("50"), "EUR", None),
         (3, 2024, "actif", "100", "a", Decimal("70"), "EUR", None)],
        "bilan_id INT, annee_fiscale INT, type_bilan STRING, poste_comptable STRING, libelle STRING, "
        "montant DECIMAL(15,2), devise STRING, date_cloture DATE",
    )
    got = {r.annee_fiscale: r.variation_pct for r in gold.balance_sheet_yoy(sheets).collect()}
    assert got == {2021: None, 2022: Decimal("150.00"), 2024: None}


def test_moving_average_forecast(spark):
    tx = spark.createDataFrame(
        [(dt.date(2025, m, 1), "facture", 1, Decimal(v)) for m, v in zip([1, 2, 3, 4], ["100", "200", "300", "400"])],
        "date_transaction DATE, type_transaction STRING, client_id INT, montant_ht DECIMAL(12,2)",
    )
    rows = gold.moving_average_forecast(tx).orderBy("mois_cible").collect()
    assert [r.ca_prevu for r in rows] == [None, Decimal("100.00"), Decimal("150.00"), Decimal("200.00")]
    assert [r.ecart_pct for r in rows] == [None, Decimal("100.00"), Decimal("100.00"), Decimal("100.00")]


def test_supply_delay_and_late_rate(spark):
    supply = spark.createDataFrame(
        [(dt.date(2025, 1, d), 1, 1, 10, Decimal("1.00"), r, "livre") for d, r in [(1, -2), (2, 4), (3, None)]],
        "date_commande DATE, fournisseur_id INT, produit_id INT, quantite INT, prix_unitaire DECIMAL(10,2), "
        "retard_jours INT, statut STRING",
    )
    products = spark.createDataFrame([(1, "mastic")], "produit_id INT, categorie STRING")
    r = gold.supply_kpis(supply, products).first()
    assert (r.delai_moyen_jours, r.taux_retard_pct) == (Decimal("3.0"), Decimal("33.33"))


def test_year_to_date_and_attainment(spark):
    orders = spark.createDataFrame(
        [(1, dt.date(2025, 11, 3), Decimal("100")), (1, dt.date(2025, 12, 3), Decimal("200")), (1, dt.date(2026, 1, 3), Decimal("50"))],
        "client_id INT, date_commande DATE, montant_apres_remise DECIMAL(12,2)",
    )
    dim = spark.createDataFrame([(1, "X", "A")], "client_id INT, raison_sociale STRING, categorie_abc STRING")
    rows = gold.key_accounts(orders, dim).orderBy("date_periode").collect()
    assert [r.ca_cumul_annee for r in rows] == [Decimal("100"), Decimal("300"), Decimal("50")]
    assert {r.atteinte_objectif_pct for r in rows} == {Decimal("90.91")}


def test_rollup_window_edges(spark):
    readings = spark.createDataFrame(
        [("C", "temperature", 1.0, dt.datetime(2026, 1, 1, 10, 4, 59), "L1", "A", 80.0, False),
         ("C", "temperature", 2.0, dt.datetime(2026, 1, 1, 10, 5, 0), "L1", "A", 80.0, False)],
        "capteur_id STRING, type_mesure STRING, valeur DOUBLE, timestamp_capteur TIMESTAMP, ligne_production STRING, "
        "zone STRING, qualite_signal DOUBLE, is_anomalie BOOLEAN",
    )
    rows = gold.sensor_rollup(readings).collect()
    assert len(rows) == 2 and all(r.ecart_type is None for r in rows)


def test_iqr_outlier(spark):
    vals = [10, 11, 12, 13, 14, 15, 16, 100]
    readings = spark.createDataFrame(
        [(i, "C", "temperature", float(v), dt.datetime(2026, 1, 1), "L1", "A") for i, v in enumerate(vals)],
        "event_id BIGINT, capteur_id STRING, type_mesure STRING, valeur DOUBLE, timestamp_capteur TIMESTAMP, "
        "ligne_production STRING, zone STRING",
    )
    rows = gold.iqr_anomalies(readings).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.valeur_anomalie, r.valeur_attendue, r.ecart_pct, r.severite) == (100.0, 13.0, 669.23, "critical")


def test_order_validation_codes(spark):
    # Payloads are made up for the test.
    payloads = [
        ("{}",),
        ('{"order_id": null, "client_id": 1, "order_date": "2025-01-01", "items": [1]}',),
        ('{"order_id": 1, "client_id": 1, "order_date": "2025-01-01", "status": null, "items": "[1]"}',),
        ('{"order_id": 1, "order_id": 2}',),
        ("[1]",),
        ("null",),
    ]
    df = validate_json_orders(spark.createDataFrame(payloads, "order_payload STRING"))
    got = [r.errors for r in df.collect()]
    assert got[0] == ["missing_order_id", "missing_client_id", "missing_order_date", "missing_items"]
    assert got[1] == []
    assert got[2] == ["invalid_status", "invalid_items"]
    assert got[3] == got[4] == got[5] == ["invalid_json"]


def test_order_parsing(spark):
    # Payloads are made up for the test.
    rows = [
        ('{"order_id": 5015411, "client_id": "12", "order_date": "2025-01-02", "total_amount": "12.50"}', "web", "x",
         TS, "f", "b"),
        ('{"order_id": "WEB-1", "order_date": "02/01/2025", "total_amount": true}', "web", "x", TS, "f", "b"),
        ("null", "web", "x", TS, "f", "b"),
    ]
    df = parse_json_orders(spark.createDataFrame(rows, bronze_schema("raw_json_orders")))
    got = df.orderBy("order_id").collect()
    assert [(r.order_id, r.order_date, r.total_amount) for r in got] == [
        ("5015411", dt.date(2025, 1, 2), 12.5),
        ("WEB-1", None, None),
    ]


def test_mail_body_and_language(spark):
    # Mail bodies are made up for the test.
    rows = [
        {"mail_id": "1", "corps": "a\r\nb\tc\nd", "pieces_jointes": '["x.pdf"]'},
        {"mail_id": "MSG-2", "corps": "see the tour de france", "pieces_jointes": '{"a": 1}'},
        {"mail_id": "3", "corps": "The end"},
    ]
    got = silver.clean_mails(raw(spark, "raw_mails", rows)).collect()
    assert [(r.mail_id, r.corps_nettoye, r.nb_pieces_jointes, r.langue_detectee) for r in got] == [
        (1, "a b cd", 1, "unknown"),
        (None, "see the tour de france", 0, "fr"),
        (3, "The end", 0, "unknown"),
    ]


def test_signal_filter(spark):
    rows = [{"event_id": str(i), "capteur_id": "CAPT-PROD-000001", "valeur": 1.0, "qualite_signal": q}
            for i, q in enumerate([50.0, 50.1, None])]
    got = [r.event_id for r in landed_events(raw(spark, "raw_iot_stream", rows)).collect()]
    assert got == ["1"]


def test_alert_records(spark):
    df = spark.createDataFrame(
        [("CAPT-PROD-000001", None, dt.datetime(2026, 11, 30, 8, 5, 3, 120000)), (None, "critical", dt.datetime(2026, 11, 30, 8, 5, 3))],
        "capteur_id STRING, severite STRING, timestamp_detection TIMESTAMP",
    )
    got = build_alerts(df).collect()
    assert got[0].alert_id == "ALT-CAPT-PROD-000001-20261130080503"
    assert got[0].severite == "info" and got[0].horodatage == "2026-11-30T08:05:03.120000+00:00"
    assert got[1].alert_id == "ALT--20261130080503" and got[1].horodatage == "2026-11-30T08:05:03+00:00"


def test_mean_yield_is_unweighted(spark):
    prod = spark.createDataFrame(
        [(2025, 1, "L1", Decimal("50"), 0, 1, 10)] + [(2025, 1, "L2", Decimal("100"), 0, 9, 10)],
        "annee INT, mois INT, ligne_production STRING, taux_rendement_moyen DECIMAL(16,2), nb_incidents BIGINT, "
        "nb_ordres BIGINT, quantite_produite_total BIGINT",
    )
    assert measures.production_measures(prod, ()).first().taux_rendement_moyen == 75.0


def test_key_account_share_replaces_the_class_filter(spark):
    sales = spark.createDataFrame([(2025, 1, Decimal("300")), (2025, 2, Decimal("100"))],
                                  "annee INT, client_id INT, ca_net_ht DECIMAL(33,6)")
    dim = spark.createDataFrame([(1, "A"), (2, "B")], "client_id INT, categorie_abc STRING")
    got = measures.key_account_share(sales, dim, where={"categorie_abc": "B"}).collect()
    assert [(r.categorie_abc, r.part_grands_comptes) for r in got] == [("B", 3.0)]


def test_top_ten_keeps_ties(spark):
    sales = spark.createDataFrame([(2025, i, Decimal("10")) for i in range(11)],
                                  "annee INT, client_id INT, ca_net_ht DECIMAL(33,6)")
    assert measures.top10_client_sales(sales).first().ca_top10 == Decimal("110")


def test_division_helper(spark):
    from atelier.operators.aggregates import div0

    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (1.0, 4.0)], "a DOUBLE, b DOUBLE")
    assert [r.x for r in df.select(div0(F.col("a"), F.col("b")).alias("x")).collect()] == [0.0, 0.0, 0.25]


def test_conform_table_casts_and_defaults(spark):
    from atelier.operators.dedup import conform_table

    df = spark.createDataFrame([(1, "123.456", "x")], "a INT, b STRING, extra STRING")
    out = conform_table(df, "a BIGINT, b DECIMAL(5,2), c STRING, d INT", {"c": "dflt"})
    assert out.columns == ["a", "b", "c", "d"]
    r = out.first()
    assert (r.a, r.b, r.c, r.d) == (1, Decimal("123.46"), "dflt", None)
    assert conform_table(df, "b DECIMAL(3,2)").first().b is None


def test_publish_views(spark, small):
    import tempfile

    from atelier.plans import refresh
    from atelier.sources.warehouse import Warehouse

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="atelier-views-"))
    refresh.finance_domain_refresh(refresh.Job(spark, small, wh))
    rows = {r.view_name: (r.table_name, r.row_count) for r in refresh.publish_views(wh).collect()}
    assert set(rows) == {"v_marges_mensuelles", "v_forecast_vs_reel", "v_bilans_comparatifs"}
    assert rows["v_marges_mensuelles"] == ("fact_marges", wh.read("fact_marges").count())
    # A view moves on with its table.
    wh.write(wh.read("fact_marges").limit(3), "gold", "fact_marges")
    assert spark.table("v_marges_mensuelles").count() == 3


@pytest.mark.parametrize("since", ["2026-11-30", "2026-03-01", "2030-01-01"])
def test_changed_months_equal_a_full_rebuild(spark, small, since):
    import tempfile

    from atelier.plans import refresh
    from atelier.plans.from_bronze import _lake
    from atelier.sources.warehouse import Warehouse

    job = refresh.Job(spark, small, Warehouse(spark, tempfile.mkdtemp(prefix="atelier-months-")))
    margins = _lake(spark, small).monthly_margins
    want = sorted(map(tuple, margins.collect()), key=repr)
    for _ in range(2):
        months = refresh.refresh_changed_months(job, since).collect()
        assert sorted(map(tuple, job.wh.read("fact_marges").select(margins.columns).collect()), key=repr) == want
        assert sum(r.row_count for r in months) == len(want)
    assert any(r.rewritten for r in months) == (since < "2030")


def test_an_invoice_that_moves_changes_both_months(spark):
    import tempfile

    from atelier.plans import refresh
    from atelier.sources.bronze import bronze_schema
    from atelier.sources.warehouse import Warehouse

    folder = tempfile.mkdtemp(prefix="atelier-moved-")

    def row(key, date, kind, landed):
        fields = [key, date, kind, "1", "10.00", None, None, None, None, None, None, None, None]
        return (*fields, dt.datetime.fromisoformat(landed), "f", "b")

    # Transactions are made up for the test.
    rows = [row("1", "2026-03-05", "facture", "2026-03-06"), row("2", "2026-05-05", "facture", "2026-05-06"),
            row("3", "2026-06-05", "facture", "2026-06-06"), row("1", "2026-04-05", "facture", "2026-11-30"),
            row("3", "2026-06-05", "avoir", "2026-12-01"), row("4", None, "facture", "2026-12-01")]
    spark.createDataFrame(rows, bronze_schema("raw_erp_finance")).write.parquet(f"{folder}/raw_erp_finance.parquet")
    months = refresh.refresh_changed_months(refresh.Job(spark, folder, Warehouse(spark, f"{folder}/tables")), "2026-11-30")
    assert {(r.annee, r.mois): (r.rewritten, r.row_count, int(r.ca_ht)) for r in months.collect()} == {
        (2026, 3): (True, 0, 0), (2026, 4): (True, 1, 10), (2026, 5): (False, 1, 10), (2026, 6): (True, 0, 0), (None, None): (True, 1, 10),
    }


def test_models_share_the_forecast_table(spark, small):
    import tempfile

    from atelier.plans import gold, refresh
    from atelier.plans.forecast import MODEL_NAME, seasonal_forecast
    from atelier.sources.warehouse import Warehouse

    job = refresh.Job(spark, small, Warehouse(spark, tempfile.mkdtemp(prefix="atelier-forecast-")))
    refresh.finance_domain_refresh(job)
    dtypes, before = job.wh.read("fact_forecast").dtypes, job.wh.read("fact_forecast").collect()
    series = spark.createDataFrame([(dt.date(2026, m, 1), 100.0 * m) for m in range(1, 7)], "ds DATE, ca_net_ht DOUBLE")
    for _ in range(2):
        refresh.write_forecast(job, seasonal_forecast(series), MODEL_NAME)
        assert job.audit[-1][:2] == ("fact_forecast", 18)
    after = job.wh.read("fact_forecast")
    assert after.dtypes == dtypes
    kept = after.where(F.col("modele_utilise") == gold.MOVING_AVERAGE)
    assert sorted(kept.collect(), key=repr) == sorted(before, key=repr)


def test_landing_keeps_values_as_text(spark):
    from atelier.sources.bronze import land_bronze

    when = dt.datetime(2026, 1, 2, 3, 4, 5)
    rows = [(7, 17.0, " A ", when), (None, 1e10, "", when.replace(microsecond=120000)), (-1, -1.25e-7, None, None),
            (0, float("nan"), "null", None), (1, 0.05, "é", None), (2, 2.0**-44, "x", None)]
    landed = land_bronze(spark.createDataFrame(rows, "i INT, d DOUBLE, s STRING, t TIMESTAMP"), "src", "b1", "2026-12-01")
    got = landed.collect()
    assert [r.i for r in got] == ["7", None, "-1", "0", "1", "2"]
    assert [r.d for r in got] == ["17.0", "10000000000.0", "-0.000000125", "NaN", "0.05", "0.00000000000005684341886080802"]
    assert [r.s for r in got] == [" A ", "", None, "null", "é", "x"]
    assert [r.t for r in got] == ["2026-01-02 03:04:05", "2026-01-02 03:04:05.12", None, None, None, None]
    assert {(r._source_file, r._batch_id) for r in got} == {("src", "b1")}


def test_incremental_landing_on_typed_and_text_sources(spark):
    from atelier.sources.bronze import load_incremental

    typed = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1)), (2, dt.datetime(2025, 6, 1)), (3, None)], "id INT, date_modification TIMESTAMP"
    )
    assert [r.id for r in load_incremental(typed, "2025-06-01").collect()] == [2]
    text = spark.createDataFrame([(1, "2025-01-01 00:00:00"), (2, "2025-06-01 00:00:00"), (3, "hier"), (4, "12:30"), (5, "2025")],
                                 "id INT, date_modification STRING")
    assert [r.id for r in load_incremental(text, "2025-06-01").collect()] == [2]
    assert [r.id for r in load_incremental(text).collect()] == [1, 2]


def test_calendar_parts_and_defaults(spark):
    from atelier.operators.dedup import add_calendar, fill_defaults

    df = spark.createDataFrame([(dt.date(2026, 1, 1), None), (None, "x")], "d DATE, s STRING")
    rows = fill_defaults(add_calendar(df, "d"), {"s": "vide"}).collect()
    assert (rows[0].annee, rows[0].mois, rows[0].trimestre, rows[0].semaine, rows[0].s) == (2026, 1, 1, 1, "vide")
    assert (rows[1].annee, rows[1].s) == (None, "x")


def test_cluster_settings_scale_with_input():
    from atelier.sources.bronze import cluster_settings

    big = cluster_settings(100 * 2**40, 8000)
    small = cluster_settings(2**20, 8)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert int(small["spark.sql.shuffle.partitions"]) == 16
