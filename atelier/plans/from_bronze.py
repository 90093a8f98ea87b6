"""Every dataset of the lakehouse, computed from a folder of bronze tables.

Each function takes a session and the folder holding the ``raw_*.parquet``
tables and returns the dataset as a lazy DataFrame, with the library's
default parameters (``as_of`` 2026-12-01, no report filters). They are the
reproducible, whole-table form of the nightly jobs: the refresh jobs in
``atelier.plans.refresh`` compute the same rows and also write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.plans import measures as M
from atelier.plans import reports as R
from atelier.plans import services as X
from atelier.plans.lake import DEFAULT_AS_OF, Lake
from atelier.sources.bronze import changed_order_lines as _changed_lines
from atelier.sources.bronze import load_incremental as _load_incremental


def _lake(spark: SparkSession, bronze_dir: str, shared: tuple[str, ...] = ()) -> Lake:
    return Lake(spark, bronze_dir, shared=shared)


# silver
def clean_clients(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).clean_clients


def clean_products(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).clean_products


def clean_transactions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).clean_transactions


def clean_balance_sheets(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).clean_balance_sheets


def clean_production(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).clean_production


def clean_supply(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).clean_supply


def clean_sanitary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).clean_sanitary


def clean_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).clean_orders


def clean_order_lines(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).clean_order_lines


def clean_readings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).clean_readings


def clean_mails(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Run the mail job and return the rows of the table it replaces."""
    from atelier.plans import refresh

    job = _job(spark, bronze_dir, "mails")
    refresh.mail_refresh(job)
    return job.wh.read("clean_mails_parsed").drop("_cleaned_ts")


# gold
def client_dimension(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).client_dimension


def client_dimension_cold_start(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans.gold import client_dimension_cold_start as cold

    return cold(_lake(spark, bronze_dir).clean_clients)


def product_dimension(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).product_dimension


def monthly_margins(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).monthly_margins


def balance_sheet_yoy(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).balance_sheet_yoy


def moving_average_forecast(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).moving_average_forecast


def production_kpis(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).production_kpis


def supply_kpis(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).supply_kpis


def sanitary_kpis(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).sanitary_kpis


def sales_fact(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).sales_fact


def key_accounts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir, shared=('clean_orders',)).key_accounts


def sensor_rollup(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).sensor_rollup


def iqr_anomalies(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _lake(spark, bronze_dir).iqr_anomalies


# relational outputs over the facts
def top_clients(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir)
    return M.top_clients(lake.sales_fact, lake.client_names)


def monthly_revenue_series(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return M.monthly_revenue_series(_lake(spark, bronze_dir).sales_fact)


def cross_domain_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Monthly finance revenue and net sales stacked; also published as the view ``v_ca_cross_domain``."""
    lake = _lake(spark, bronze_dir)
    df = M.cross_domain_revenue(lake.monthly_margins, lake.sales_fact)
    df.createOrReplaceTempView("v_ca_cross_domain")
    return df


# measures
def finance_measures(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir)
    return M.finance_measures(lake.monthly_margins, lake.client_dimension_on_demand())


def prior_year_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir, shared=('clean_transactions',))
    return M.prior_year_revenue(lake.monthly_margins, lake.client_dimension_on_demand())


def forecast_gap(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir, shared=('clean_transactions',))
    return M.forecast_gap(lake.monthly_margins, lake.moving_average_forecast, lake.client_dimension_on_demand())


def operations_measures(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir)
    return M.operations_measures(lake.production_kpis, lake.supply_kpis, lake.sanitary_kpis)


def sales_measures(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir)
    return M.sales_measures(lake.sales_fact, lake.client_dimension_on_demand())


def key_account_share(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir, shared=('clean_orders',))
    return M.key_account_share(lake.sales_fact, lake.client_dimension)


def top10_client_sales(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return M.top10_client_sales(_lake(spark, bronze_dir).sales_fact)


# services
def list_clients(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return X.list_clients(_lake(spark, bronze_dir).client_dimension)


def get_client(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return X.get_client(_lake(spark, bronze_dir).client_dimension, 1)


def finance_kpis(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir, shared=("clean_transactions", "monthly_margins"))
    return X.finance_kpis(lake.monthly_margins, lake.moving_average_forecast, lake.client_dimension_on_demand())


def list_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return X.list_orders(_lake(spark, bronze_dir).clean_orders)


def recent_measures(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return X.recent_measures(_lake(spark, bronze_dir).sensor_rollup)


def list_anomalies(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return X.list_anomalies(_lake(spark, bronze_dir).iqr_anomalies)


# reports
def report_finance_overview(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir, shared=("clean_transactions", "monthly_margins"))
    return R.report_finance_overview(
        lake.monthly_margins, lake.moving_average_forecast, lake.client_dimension_on_demand()
    )


def report_margin_detail(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir, shared=("clean_transactions", "monthly_margins"))
    return R.report_margin_detail(lake.monthly_margins, lake.client_dimension)


def report_balance_matrix(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.report_balance_matrix(_lake(spark, bronze_dir).balance_sheet_yoy)


def report_production(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.report_production(_lake(spark, bronze_dir).production_kpis)


def report_supply(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.report_supply(_lake(spark, bronze_dir).supply_kpis)


def report_sanitary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.report_sanitary(_lake(spark, bronze_dir).sanitary_kpis)


def report_sales_overview(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir)
    return R.report_sales_overview(lake.sales_fact, lake.client_dimension_on_demand())


def report_client_analysis(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir, shared=('clean_orders', 'clean_order_lines'))
    return R.report_client_analysis(lake.sales_fact, lake.client_dimension)


def report_key_accounts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir, shared=('clean_orders',))
    return R.report_key_accounts(lake.key_accounts, lake.sales_fact, lake.client_dimension)


# incremental landing: the given table stands for the ERP source; selected rows are
# appended to a bronze table of a new warehouse and read back from it
def load_incremental(spark: SparkSession, bronze_dir: str) -> DataFrame:
    wh = _warehouse(spark, "landing")
    wh.append(_load_incremental(_lake(spark, bronze_dir).raw("raw_erp_sales")), "bronze", "raw_erp_sales")
    return wh.read("raw_erp_sales")


def changed_order_lines(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = _lake(spark, bronze_dir)
    wh = _warehouse(spark, "landing")
    wh.append(_changed_lines(lake.raw("raw_sales_lines"), lake.raw("raw_erp_sales")), "bronze", "raw_sales_lines")
    return wh.read("raw_sales_lines")


# semi-structured
def parse_json_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.functions.json_orders import parse_json_orders as parse

    return parse(_lake(spark, bronze_dir).raw("raw_json_orders"))


def validate_json_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.functions.json_orders import validate_json_orders as validate

    return validate(_lake(spark, bronze_dir).raw("raw_json_orders"))


# sensor stream and dashboard tiles over the landed events
def _landed(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.streaming.sensors import landed_events

    return landed_events(_lake(spark, bronze_dir).raw("raw_iot_stream"))


def gauge_temperature(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.streaming import dashboard as D

    return D.gauge_temperature(_landed(spark, bronze_dir))


def gauge_pressure(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.streaming import dashboard as D

    return D.gauge_pressure(_landed(spark, bronze_dir))


def gauge_humidity(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.streaming import dashboard as D

    return D.gauge_humidity(_landed(spark, bronze_dir))


def minute_timeline(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.streaming import dashboard as D

    return D.minute_timeline(_landed(spark, bronze_dir))


def count_above_p99(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.streaming import dashboard as D

    return D.count_above_p99(_landed(spark, bronze_dir))


def zone_heatmap(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.streaming import dashboard as D

    return D.zone_heatmap(_landed(spark, bronze_dir))


def latest_events(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.streaming import dashboard as D

    return D.latest_events(_landed(spark, bronze_dir))


def grade_by_threshold(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.streaming.sensors import grade_by_threshold as grade
    from atelier.streaming.sensors import sensor_limits

    return grade(_landed(spark, bronze_dir), sensor_limits(spark))


def build_alerts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.streaming.sensors import build_alerts as alerts

    return alerts(_lake(spark, bronze_dir).iqr_anomalies)


# learned anomalies and forecasts
def sensor_feature_windows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans.anomaly import sensor_feature_windows as features

    return features(_lake(spark, bronze_dir).clean_readings)


def column_quantiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans.anomaly import column_quantiles as quantiles

    return quantiles(sensor_feature_windows(spark, bronze_dir))


def impute_sensor_features(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans.anomaly import fill_values, impute_features
    from atelier.operators.ranking import materialize

    features = materialize(sensor_feature_windows(spark, bronze_dir))
    return impute_features(features, fill_values(features))


def _anomaly_model(spark: SparkSession, features: DataFrame):
    """An anomaly model fitted to feature windows, saved and loaded back."""
    from atelier.plans.anomaly import AnomalyModel

    place = f"{_warehouse(spark, 'anomalies').root}/models/kmeans_anomalies"
    AnomalyModel.fit(features).save(spark, place)
    return AnomalyModel.load(spark, place)


def cluster_sensor_windows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.operators.ranking import materialize

    features = materialize(sensor_feature_windows(spark, bronze_dir))
    return _anomaly_model(spark, features).cluster(features).select(
        "capteur_id", "ligne_production", "zone", "window_start", "cluster", "distance_centre"
    )


def kmeans_anomalies(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Run the daily anomaly job and return the anomalies it writes."""
    from atelier.plans import refresh

    job = _job(spark, bronze_dir, "anomalies")
    refresh.anomaly_model_refresh(job)
    return job.wh.read("fact_iot_anomalies_ml").drop("_computed_ts")


def score_sensor_windows(spark: SparkSession, bronze_dir: str, cutoff: str = "2026-11-30 05:00:00") -> DataFrame:
    """Score the windows from ``cutoff`` on with a model fitted to all earlier ones."""
    from atelier.operators.ranking import materialize

    features = materialize(sensor_feature_windows(spark, bronze_dir))
    later = F.col("window_start") >= F.lit(cutoff).cast("timestamp")
    return _anomaly_model(spark, features.where(~later)).scores(features.where(later))


def seasonal_forecast(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.operators.dedup import conform
    from atelier.plans.forecast import FORECAST_COLUMNS
    from atelier.plans.forecast import seasonal_forecast as fit

    return conform(fit(monthly_revenue_series(spark, bronze_dir)), FORECAST_COLUMNS)


def seasonal_forecast_by_category(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans.forecast import seasonal_forecast as fit

    series = M.monthly_revenue_series(_lake(spark, bronze_dir).sales_fact, keys=("categorie_produit",))
    return fit(series, keys=("categorie_produit",))


# jobs that write: each call works in a new warehouse under the session's checkpoint folder
def _warehouse(spark: SparkSession, label: str):
    import uuid

    from atelier.sources.bronze import work_dir
    from atelier.sources.warehouse import Warehouse

    return Warehouse(spark, work_dir(spark, f"{label}-{uuid.uuid4().hex[:10]}"))


# Nightly jobs land what the ERP changed from this day on; earlier changes have landed before.
CHANGED_SINCE = "2026-11-30"


def _job(spark: SparkSession, bronze_dir: str, label: str):
    from atelier.plans.refresh import Job

    return Job(spark, bronze_dir, _warehouse(spark, label), source_dir=bronze_dir, since=CHANGED_SINCE)


def shared_domain_refresh(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans import refresh

    return refresh.shared_domain_refresh(_job(spark, bronze_dir, "shared"))


def finance_domain_refresh(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans import refresh

    return refresh.finance_domain_refresh(_job(spark, bronze_dir, "finance"))


def refresh_changed_months(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Bring the monthly margins up to date after the last day's landing."""
    from atelier.plans import refresh

    job = refresh.Job(spark, bronze_dir, _warehouse(spark, "months"))
    return refresh.refresh_changed_months(job, CHANGED_SINCE)


def sensor_quartiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Quartiles of each sensor over 30 days, merged from a stored sketch per day."""
    from atelier.plans import refresh

    return refresh.quartile_refresh(refresh.Job(spark, bronze_dir, _warehouse(spark, "quartiles")))


def active_clients_by_period(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Active clients of every year, quarter and month, merged from a stored set of clients per month."""
    from atelier.plans import refresh

    job = refresh.Job(spark, bronze_dir, _warehouse(spark, "clients"))
    job.wh.write(_lake(spark, bronze_dir).sales_fact, "gold", "fact_ventes", ("annee", "mois"))
    return refresh.active_client_refresh(job)


def live_tiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The means on the live dashboard, from the minute totals that the routed event stream keeps."""
    from atelier.streaming.dashboard import tiles_from_minutes
    from atelier.streaming.sensors import read_sink

    return tiles_from_minutes(read_sink(spark, _routed(spark, bronze_dir), "minutes"))


def operations_domain_refresh(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans import refresh

    return refresh.operations_domain_refresh(_job(spark, bronze_dir, "operations"))


def sales_domain_refresh(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans import refresh

    return refresh.sales_domain_refresh(_job(spark, bronze_dir, "sales"))


def iot_domain_refresh(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans import refresh

    return refresh.iot_domain_refresh(_job(spark, bronze_dir, "iot"))


def daily_refresh_all(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans import refresh

    return refresh.daily_refresh_all(
        spark, bronze_dir, _warehouse(spark, "daily"), source_dir=bronze_dir, since=CHANGED_SINCE
    )


def publish_views(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Build the tables of all domains and publish them as views for other domains to query."""
    from atelier.plans import refresh

    job = _job(spark, bronze_dir, "views")
    refresh.shared_domain_refresh(job)
    refresh.finance_domain_refresh(job)
    refresh.operations_domain_refresh(job)
    refresh.sales_domain_refresh(job)
    refresh.iot_domain_refresh(job)
    return refresh.publish_views(job.wh)


def conform_silver_tables(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans.conform import conform_silver_tables as check

    lake = _lake(spark, bronze_dir)
    return check(
        {
            "clean_clients": lake.clean_clients,
            "clean_produits": lake.clean_products,
            "clean_finance_transactions": lake.clean_transactions,
            "clean_bilans_comptables": lake.clean_balance_sheets,
            "clean_operations_production": lake.clean_production,
            "clean_supply_chain": lake.clean_supply,
            "clean_process_sanitaire": lake.clean_sanitary,
            "clean_sales_orders": lake.clean_orders,
            "clean_sales_distributions": lake.clean_order_lines,
            "clean_iot_measures": lake.clean_readings,
        }
    )


def export_client_documents(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.sources.documents import client_documents, write_documents

    docs = client_documents(_lake(spark, bronze_dir).client_dimension)
    wh = _warehouse(spark, "exports")
    write_documents(docs, f"{wh.root}/clients", "type_client")
    return docs


def export_recent_events(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.sources.documents import write_documents
    from atelier.streaming.dashboard import recent_event_documents

    docs = recent_event_documents(_landed(spark, bronze_dir))
    wh = _warehouse(spark, "exports")
    write_documents(docs, f"{wh.root}/events", "capteur_id")
    return docs


def ingest_json_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Ingest all order payloads and return the parsed orders as written."""
    from atelier.plans import refresh

    job = refresh.Job(spark, bronze_dir, _warehouse(spark, "orders"))
    refresh.order_refresh(job)
    return job.wh.read("json_orders_parsed").drop("_cleaned_ts")


def _routed(spark: SparkSession, bronze_dir: str) -> str:
    """Route the whole event table as a stream; returns the folder of its sinks.

    The files of a finished table are in no order of arrival. All of them are one
    micro-batch, so no event is late because another file came first.
    """
    from atelier.sources.bronze import prepare_session
    from atelier.streaming.sensors import read_sensor_stream, route_stream

    prepare_session(spark)
    root = _warehouse(spark, "stream").root
    events = read_sensor_stream(spark, f"{bronze_dir}/raw_iot_stream.parquet*")
    route_stream(events, root).awaitTermination()
    return root


def sensor_stream_ingest(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Route the event stream to bronze, dashboard and statistics; the dashboard's events are returned."""
    from atelier.streaming.sensors import read_sink

    return read_sink(spark, _routed(spark, bronze_dir), "dashboard")


def stream_tumbling_stats(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The statistics that the routed event stream leaves."""
    from atelier.streaming.sensors import read_tumbling_stats

    return read_tumbling_stats(spark, _routed(spark, bronze_dir))


def compact_table(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.sources.maintenance import compact_table as compact

    root = _warehouse(spark, "compact").root
    out = None
    for name in ("raw_iot_stream", "raw_sales_lines"):
        r = compact(spark, f"{bronze_dir}/{name}.parquet", f"{root}/{name}")
        out = r if out is None else out.unionByName(r)
    return out


def cluster_table(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.sources.maintenance import cluster_table as zorder

    root = _warehouse(spark, "cluster").root
    a = zorder(spark, f"{bronze_dir}/raw_iot_stream.parquet", f"{root}/raw_iot_stream", ["capteur_id", "_ingestion_ts"])
    b = zorder(spark, f"{bronze_dir}/raw_sales_lines.parquet", f"{root}/raw_sales_lines", ["commande_id", "produit_id"])
    return a.unionByName(b)


def table_maintenance_weekly(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans import refresh
    from atelier.sources.maintenance import maintain_tables

    wh = _warehouse(spark, "weekly")
    job = refresh.Job(spark, bronze_dir, wh)
    refresh.finance_domain_refresh(job)
    refresh.shared_domain_refresh(job)
    refresh.operations_domain_refresh(job)
    refresh.sales_domain_refresh(job)
    refresh.iot_domain_refresh(job)
    return maintain_tables(wh)


def balance_matrix_wide(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The balance-sheet matrix as displayed: one row per sheet type and account, fiscal years as columns."""
    from pyspark.sql import functions as F

    yoy = _lake(spark, bronze_dir).balance_sheet_yoy
    years = sorted(r[0] for r in yoy.select("annee_fiscale").where(F.col("annee_fiscale").isNotNull()).distinct().collect())
    return R.balance_matrix_wide(yoy, years)


def load_snapshot(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Full-snapshot landing of the balance sheets: the whole source table replaces the bronze copy."""
    wh = _warehouse(spark, "snapshot")
    wh.write(_lake(spark, bronze_dir).raw("raw_erp_bilans"), "bronze", "raw_erp_bilans")
    return wh.read("raw_erp_bilans")


def land_bronze(
    spark: SparkSession, source_dir: str, source: str = "lineitem", batch_id: str = "batch-1", as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Append a typed source table to bronze: every column as text, with its lineage."""
    from atelier.sources.bronze import land_bronze as as_landed
    from atelier.sources.bronze import scan_table

    wh = _warehouse(spark, "landing")
    wh.append(as_landed(scan_table(spark, source_dir, source), source, batch_id, as_of), "bronze", source)
    return wh.read(source)


# datasets across domains
def daily_kpis(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans.cross_domain import daily_kpis as daily

    lake = _lake(spark, bronze_dir)
    return daily(lake.clean_transactions, lake.clean_orders, lake.clean_production, lake.iqr_anomalies)


def alert_inbox(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Write the alerts of all domains to one table and read it back."""
    from atelier.plans.cross_domain import alert_inbox as inbox

    lake = _lake(spark, bronze_dir)
    wh = _warehouse(spark, "alerts")
    wh.write(inbox(lake.iqr_anomalies, lake.clean_supply, lake.clean_sanitary), "gold", "alertes")
    return wh.read("alertes")


def check_model_relationships(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Keys of the margins and sales facts that do not match exactly one dimension row."""
    from atelier.operators.ranking import materialize
    from atelier.plans.cross_domain import broken_keys

    lake = _lake(spark, bronze_dir, shared=("clean_orders",))
    clients = materialize(lake.client_dimension.select("client_id"))
    sales = materialize(lake.sales_fact.select("client_id", "produit_id"))
    return (
        broken_keys("rel_marges_clients", lake.monthly_margins, clients, "client_id")
        .unionByName(broken_keys("rel_ventes_clients", sales, clients, "client_id"))
        .unionByName(broken_keys("rel_ventes_produits", sales, lake.product_dimension, "produit_id"))
    )


# Files of the anomaly table that one micro-batch reads.
STREAM_FILES = 64


def sensor_alerts_stream(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Append an alert for each anomaly that arrives in the anomaly table, once across restarts."""
    from atelier.streaming.sensors import build_alerts as alerts

    root = _warehouse(spark, "alert-stream").root
    anomalies = _lake(spark, bronze_dir).iqr_anomalies
    anomalies.write.parquet(f"{root}/anomalies")
    arriving = spark.readStream.schema(anomalies.schema).option("maxFilesPerTrigger", STREAM_FILES)
    sink = alerts(arriving.parquet(f"{root}/anomalies")).writeStream.format("parquet")
    sink = sink.option("path", f"{root}/alerts").option("checkpointLocation", f"{root}/_chk")
    sink.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{root}/alerts")


# records and clients through time
def rejected_records(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Write the ERP rows that cleaning drops to a quarantine table and list them."""
    from atelier.plans import rejects

    lake = _lake(spark, bronze_dir)
    wh = _warehouse(spark, "rejects")
    rows = rejects.rejected_records({name: lake.raw(name) for name in rejects.REQUIRED})
    wh.write(rows, "quarantine", "erp_rejects", ("table_name",))
    return wh.read("erp_rejects").select("table_name", "row_key", "failed_columns", "recoverable")


def client_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Write the client master with validity periods and read it back."""
    from atelier.plans.clients import client_history as history

    wh = _warehouse(spark, "client-history")
    wh.write(history(_lake(spark, bronze_dir).raw("raw_clients")), "gold", "dim_clients_historique")
    return wh.read("dim_clients_historique")


def client_retention(spark: SparkSession, bronze_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from atelier.plans.clients import client_retention as retention

    return retention(_lake(spark, bronze_dir).clean_orders, as_of)


def web_order_lines(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Write the lines of all web, EDI and marketplace orders and read them back."""
    from atelier.functions.json_orders import web_order_lines as lines

    lake = _lake(spark, bronze_dir)
    wh = _warehouse(spark, "web-lines")
    wh.write(lines(lake.raw("raw_json_orders"), lake.clean_products), "silver", "web_order_lines")
    return wh.read("web_order_lines")


def forecast_backtest(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Write every replayed forecast with its actual and return the accuracy of each model."""
    from atelier.operators.ranking import materialize
    from atelier.plans.forecast import forecast_accuracy, replayed_forecasts

    wh = _warehouse(spark, "backtest")
    wh.write(replayed_forecasts(materialize(monthly_revenue_series(spark, bronze_dir))), "gold", "previsions_rejouees")
    return forecast_accuracy(wh.read("previsions_rejouees"))


def work_order_conditions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from atelier.plans.line_conditions import work_order_conditions as conditions

    lake = _lake(spark, bronze_dir, shared=("clean_readings",))
    return conditions(lake.clean_production, lake.clean_readings)


def iot_anomaly_summary(spark: SparkSession, bronze_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from atelier.plans.line_conditions import anomaly_summary

    lake = Lake(spark, bronze_dir, as_of, shared=("clean_readings",))
    return anomaly_summary(lake.iqr_anomalies, lake.clean_readings, as_of)
