"""Clustering, stream input, text after JSON values, filters and repeated clients; all rows are made up for the tests."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from atelier.functions.json_orders import validate_json_orders
from atelier.functions.parsing import to_timestamp
from atelier.functions.text import count_attachments
from atelier.plans import from_bronze
from atelier.plans.measures import finance_measures
from atelier.sources.documents import write_documents
from atelier.sources.maintenance import cluster, z_value


def test_clustering_narrows_every_column(spark):
    rows = spark.range(20_000).select(
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("n"),
        F.format_string("sensor-with-a-long-name-%04d", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(500))).alias("name"),
    )
    files = cluster(rows, ["n", "name"], 16).groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), (F.max("n") - F.min("n")).alias("n"),
        (F.substring(F.max("name"), -4, 4).cast("int") - F.substring(F.min("name"), -4, 4).cast("int")).alias("name"),
    ).collect()
    assert len(files) > 8 and max(r["rows"] for r in files) < 5_000
    assert sum(r["n"] for r in files) / len(files) < 500 and sum(r["name"] for r in files) / len(files) < 250


def test_clustering_searches_the_range_of_a_value_once(spark, capsys):
    rows = spark.range(5_000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("n"), F.col("id").alias("m"))
    z = z_value(rows, ["n", "m"])
    assert z.where("__z < 0 OR __z >= 4096 OR __z IS NULL").count() == 0
    capsys.readouterr()
    z.explain()
    # 64 ranges a column take 63 comparisons to write down.
    assert 100 < capsys.readouterr().out.count("CASE WHEN") <= 2 * 63


def test_stream_reads_files_and_folders(spark, small, tmp_path):
    one = from_bronze.sensor_stream_ingest(spark, small).count()
    spark.read.parquet(f"{small}/raw_iot_stream.parquet").repartition(3).write.parquet(f"{tmp_path}/raw_iot_stream.parquet")
    assert from_bronze.sensor_stream_ingest(spark, str(tmp_path)).count() == one > 0


def test_text_after_a_json_value_is_invalid(spark):
    order = json.dumps({"order_id": 1, "client_id": 2, "order_date": "2026-01-01", "items": [{"sku": "a", "qty": 1}]})
    payloads = [order, order + " ", order + " x", order + "}", order + order, f"[{order}]", "", None]
    rows = spark.createDataFrame([(p,) for p in payloads], "order_payload string")
    assert [r["valid"] for r in validate_json_orders(rows).collect()] == [True, True] + [False] * 6
    lists = spark.createDataFrame([('["a", "b"]',), ('["a"] x',), ("{}",), ("[]",), (None,)], "c string")
    assert [r[0] for r in lists.select(count_attachments(F.col("c"))).collect()] == [2, 0, 0, 0, 0]


def test_only_dates_with_times_are_times(spark):
    rows = spark.createDataFrame([("12:30",), ("2025",), ("2025-03-01T10:00:00.5Z",), ("2025-03-01 10:00:00",)], "c string")
    assert [r[0] is not None for r in rows.select(to_timestamp("c")).collect()] == [False, False, True, True]


def test_documents_keep_their_partition_key(spark, tmp_path):
    write_documents(spark.createDataFrame([("1", "garage")], "id string, kind string"), f"{tmp_path}/d", "kind")
    (path,) = glob.glob(os.path.join(tmp_path, "d", "*", "*.json"))
    with open(path) as file:
        assert json.loads(file.readline()) == {"id": "1", "kind": "garage"}


def test_finance_groups_by_class_and_refuses_unknown_filters(spark, small):
    margins, clients = from_bronze.monthly_margins(spark, small), from_bronze.client_dimension(spark, small)
    by_class = finance_measures(margins, clients, by=("categorie_abc",))
    total = finance_measures(margins, clients, by=()).first()["ca_total_ht"]
    assert by_class.agg(F.sum("ca_total_ht")).first()[0] == total
    with pytest.raises(ValueError):
        finance_measures(margins, clients, where={"produit_id": 1})


def test_cards_stay_when_a_filter_keeps_no_row(spark, small):
    from atelier.plans import reports

    clients = from_bronze.client_dimension(spark, small)
    pages = {
        "production": (2, reports.report_production(from_bronze.production_kpis(spark, small), {"ligne_production": "none"})),
        "supply": (2, reports.report_supply(from_bronze.supply_kpis(spark, small), {"fournisseur_id": -1})),
        "sales": (4, reports.report_sales_overview(from_bronze.sales_fact(spark, small), clients, {"canal_vente": "none"})),
    }
    for cards, page in pages.values():
        assert page.count() == cards and page.where("visual <> 'cartes'").count() == 0
