"""Nightly and daily jobs: land, clean, build and write each domain's tables.

Each job reads bronze tables, writes silver tables stamped with
``_cleaned_ts`` and gold tables stamped with ``_computed_ts`` (and a
surrogate id where the table declares one) into a ``Warehouse``, and returns
one audit row per table written with the row count observed during the
write. Rerunning a job on unchanged input writes identical tables: every
write replaces a table, or the partitions it touches.

Landing from an ERP source (``source_dir``) is optional: when given, rows
changed since ``since`` are appended to the warehouse's own bronze tables, and
cleaning reads them together with the bronze folder, which holds what landed
before. Cleaning keeps one version of each key, so any ``since`` and any rerun
give the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from atelier.functions.json_orders import ingest_json_orders
from atelier.operators.dedup import conform
from atelier.operators.ranking import add_surrogate_key, materialize
from atelier.plans import gold, silver
from atelier.plans.lake import DEFAULT_AS_OF
from atelier.plans.summaries import active_clients, daily_sketches, merged_quartiles, monthly_client_sets
from atelier.sources.bronze import changed_order_lines, load_incremental, prepare_session, scan_table
from atelier.sources.warehouse import Warehouse

# Tables whose source replaces them as a whole.
SNAPSHOTS = ("raw_erp_bilans",)

AUDIT_SCHEMA = "table_name STRING, row_count BIGINT"
IOT_AUDIT_SCHEMA = "table_name STRING, row_count BIGINT, flagged_count BIGINT"
STEP_SCHEMA = "execution_id STRING, step_order INT, step_name STRING, status STRING"


def _run_ts(as_of: str) -> F.Column:
    """The run's clock: ``as_of`` at midnight UTC, so reruns stamp identical values."""
    return F.lit(as_of).cast("timestamp")


class Job:
    """One refresh run: where bronze is read, where tables are written, and the run's clock."""

    def __init__(
        self,
        spark: SparkSession,
        bronze_dir: str,
        warehouse: Warehouse,
        as_of: str = DEFAULT_AS_OF,
        source_dir: str | None = None,
        since: str = "1900-01-01",
    ):
        self.spark = prepare_session(spark)
        self.bronze_dir = bronze_dir
        self.wh = warehouse
        self.as_of = as_of
        self.source_dir = source_dir
        self.since = since
        self.audit: list[tuple] = []

    # bronze
    def bronze(self, name: str) -> DataFrame:
        if not self.source_dir or not self.wh.has(name):
            return scan_table(self.spark, self.bronze_dir, name)
        landed = self.wh.read(name)
        return landed if name in SNAPSHOTS else scan_table(self.spark, self.bronze_dir, name).unionByName(landed)

    def land(self, name: str, rows: DataFrame) -> None:
        if name in SNAPSHOTS:
            self.wh.write(rows, "bronze", name)
        else:
            self.wh.append(rows, "bronze", name)

    def source(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.source_dir, name)

    # writes
    def silver(self, df: DataFrame, name: str, metrics=None) -> DataFrame:
        m = self.wh.write(df.withColumn("_cleaned_ts", _run_ts(self.as_of)), "silver", name, metrics=metrics)
        self.audit.append((name, m["row_count"], m.get("flagged_count")))
        return self.wh.read(name)

    def gold(
        self, df: DataFrame, name: str, key: str | None = None, partition_by: tuple[str, ...] = (), grain=None
    ) -> DataFrame:
        if key:
            df = add_surrogate_key(df, key, grain)
            df = df.select(key, *[c for c in df.columns if c != key])
        m = self.wh.write(df.withColumn("_computed_ts", _run_ts(self.as_of)), "gold", name, partition_by)
        self.audit.append((name, m["row_count"], None))
        return self.wh.read(name)

    def audit_frame(self, with_flags: bool = False) -> DataFrame:
        if with_flags:
            return self.spark.createDataFrame(self.audit, IOT_AUDIT_SCHEMA)
        return self.spark.createDataFrame([(n, c) for n, c, _ in self.audit], AUDIT_SCHEMA)

    def silver_or_clean(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A silver table written by an earlier job, or computed from bronze when absent."""
        return self.wh.read(name) if self.wh.has(name) else build()

    def gold_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.wh.read(name) if self.wh.has(name) else build()


def _drop_stamps(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in ("_cleaned_ts", "_computed_ts") if c in df.columns])


# --- domains -------------------------------------------------------------------


def shared_domain_refresh(job: Job, cold_start: bool = False) -> DataFrame:
    """Clean clients and products, then build the client and product dimensions.

    Orders are cleaned first (they are not written here) because the client
    dimension needs them; the four shared tables are exposed as views.
    """
    clients = _drop_stamps(job.silver(silver.clean_clients(job.bronze("raw_clients")), "clean_clients"))
    products = _drop_stamps(job.silver(silver.clean_products(job.bronze("raw_produits")), "clean_produits"))
    if cold_start:
        dim = gold.client_dimension_cold_start(clients)
    else:
        orders = silver.clean_orders(job.bronze("raw_erp_sales"), job.bronze("raw_sales_lines"))
        dim = gold.client_dimension(clients, orders, job.as_of)
    job.gold(dim, "dim_clients")
    job.gold(gold.product_dimension(products), "dim_products")
    for name in ("clean_clients", "clean_produits", "dim_clients", "dim_products"):
        job.wh.publish(name, f"SELECT * FROM {job.wh.table(name)}")
    return job.audit_frame()


def finance_domain_refresh(job: Job) -> DataFrame:
    """Land changed transactions and the balance-sheet snapshot, clean, build margins,
    variations and the moving-average forecast."""
    if job.source_dir:
        job.land("raw_erp_finance", load_incremental(job.source("raw_erp_finance"), job.since))
        job.land("raw_erp_bilans", job.source("raw_erp_bilans"))
    tx = _drop_stamps(job.silver(silver.clean_transactions(job.bronze("raw_erp_finance")), "clean_finance_transactions"))
    sheets = _drop_stamps(job.silver(silver.clean_balance_sheets(job.bronze("raw_erp_bilans")), "clean_bilans_comptables"))
    job.gold(gold.monthly_margins(tx), "fact_marges", "marge_id", ("annee", "mois"), ["date_calcul", "client_id"])
    job.gold(gold.balance_sheet_yoy(sheets), "dim_bilans_comptables")
    write_forecast(job, gold.moving_average_forecast(tx, job.as_of), gold.MOVING_AVERAGE)
    return job.audit_frame()


def refresh_changed_months(job: Job, since: str) -> DataFrame:
    """Bring ``fact_marges`` up to date, rewriting only months that rows landed from ``since`` on can change.

    A month is affected if a transaction with a landed version was, or now is, an
    invoice of that month. The table is stored by year and month and holds the rows
    of ``monthly_margins`` without numbers of their own, since those would change in
    every month; it is built from the earlier rows if it doesn't exist.

    Returns a row for each month before or after: whether it was rewritten, its
    rows and its revenue.
    """
    raw, month = job.bronze("raw_erp_finance"), ("annee", "mois")
    landed = F.col("_ingestion_ts") >= F.lit(since).cast("timestamp")
    if not job.wh.has("fact_marges"):
        job.wh.write(gold.monthly_margins(silver.clean_transactions(raw.where(~landed))), "gold", "fact_marges", month)

    changed = raw.join(raw.where(landed).select("transaction_id").distinct(), "transaction_id", "left_semi")
    versions = silver.clean_transactions(changed).unionByName(silver.clean_transactions(changed.where(~landed)))
    invoiced = versions.where("type_transaction = 'facture'").select(F.year("date_transaction"), F.month("date_transaction"))
    touched = set(map(tuple, invoiced.distinct().collect()))
    held = set(map(tuple, job.wh.read("fact_marges").select(*month).distinct().collect()))

    # There are few months, however many transactions.
    months = job.spark.createDataFrame([(*m, m in touched) for m in held | touched], "annee INT, mois INT, rewritten BOOLEAN")
    margins = gold.monthly_margins(silver.clean_transactions(raw))

    def same_month(other: DataFrame) -> F.Column:
        return other["annee"].eqNullSafe(months["annee"]) & other["mois"].eqNullSafe(months["mois"])

    new = margins.join(F.broadcast(months.where("rewritten")), same_month(margins), "left_semi")
    job.wh.replace_partitions(materialize(new), "fact_marges", touched)

    now = job.wh.read("fact_marges").groupBy(*month).agg(F.count("*").alias("n"), F.sum("chiffre_affaires_ht").alias("ca"))
    return months.join(now, same_month(now), "left").select(
        months["annee"], months["mois"], "rewritten",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("ca", F.lit(0)).cast("decimal(32,2)").alias("ca_ht"),
    )


def write_forecast(job: Job, rows: DataFrame, model: str) -> None:
    """Replace one model's rows of ``fact_forecast``, a partition of their own; other models' rows stay as they are.

    The table holds amounts as decimals, whichever model they come from.
    """
    new = materialize(conform(rows, gold.FACT_FORECAST_MA).withColumn("_computed_ts", _run_ts(job.as_of)))
    if job.wh.has("fact_forecast"):
        job.wh.replace_partitions(new, "fact_forecast", [Row(modele_utilise=model)])
    else:
        job.wh.write(new, "gold", "fact_forecast", ("modele_utilise",))
    job.audit.append(("fact_forecast", new.count(), None))


def operations_domain_refresh(job: Job) -> DataFrame:
    """Land work orders, supplier orders and sanitary checks, clean them, build the three facts."""
    if job.source_dir:
        job.land("raw_erp_operations", load_incremental(job.source("raw_erp_operations"), job.since))
        job.land("raw_supply_chain", load_incremental(job.source("raw_supply_chain"), job.since))
        job.land("raw_process_sanitaire", job.source("raw_process_sanitaire"))
    prod = _drop_stamps(job.silver(silver.clean_production(job.bronze("raw_erp_operations")), "clean_operations_production"))
    supply = _drop_stamps(job.silver(silver.clean_supply(job.bronze("raw_supply_chain")), "clean_supply_chain"))
    checks = _drop_stamps(job.silver(silver.clean_sanitary(job.bronze("raw_process_sanitaire")), "clean_process_sanitaire"))
    products = _drop_stamps(
        job.silver_or_clean("clean_produits", lambda: silver.clean_products(job.bronze("raw_produits")))
    )
    job.gold(
        gold.production_kpis(prod, products), "fact_production", "production_id", ("annee", "mois"),
        ["annee", "mois", "semaine", "ligne_production", "produit_id"],
    )
    job.gold(gold.supply_kpis(supply, products), "fact_supply_chain", "supply_id", (),
             ["date_periode", "fournisseur_id", "produit_id"])
    job.gold(gold.sanitary_kpis(checks), "fact_process_sanitaire", "sanitaire_id", (),
             ["date_periode", "ligne_production", "type_controle"])
    return job.audit_frame()


def sales_domain_refresh(job: Job) -> DataFrame:
    """Land changed orders and every line of them (both before cleaning), clean, build the
    sales fact and key-account tracking from the shared dimensions."""
    if job.source_dir:
        orders_src = job.source("raw_erp_sales")
        changed = load_incremental(orders_src, job.since)
        lines = changed_order_lines(job.source("raw_sales_lines"), orders_src, job.since)
        job.land("raw_erp_sales", changed)
        job.land("raw_sales_lines", lines)
    orders = _drop_stamps(
        job.silver(silver.clean_orders(job.bronze("raw_erp_sales"), job.bronze("raw_sales_lines")), "clean_sales_orders")
    )
    lines = _drop_stamps(job.silver(silver.clean_order_lines(job.bronze("raw_sales_lines")), "clean_sales_distributions"))
    clients = job.silver_or_clean("clean_clients", lambda: silver.clean_clients(job.bronze("raw_clients")))
    products = job.silver_or_clean("clean_produits", lambda: silver.clean_products(job.bronze("raw_produits")))
    dim_c = _drop_stamps(job.gold_or_build("dim_clients", lambda: gold.client_dimension(_drop_stamps(clients), orders, job.as_of)))
    dim_p = _drop_stamps(job.gold_or_build("dim_products", lambda: gold.product_dimension(_drop_stamps(products))))
    job.gold(gold.sales_fact(orders, lines, dim_c, dim_p), "fact_ventes", "vente_id", ("annee", "mois"))
    job.gold(gold.key_accounts(orders, dim_c), "dim_clients_grands_comptes", "grand_compte_id", ("annee", "mois"))
    return job.audit_frame()


def iot_domain_refresh(job: Job) -> DataFrame:
    """Rebuild the last 30 days of readings from bronze, then rollups and IQR anomalies."""
    readings = silver.clean_readings(job.bronze("raw_iot_stream"), job.as_of)
    readings = _drop_stamps(
        job.silver(readings, "clean_iot_measures", metrics={"flagged_count": F.count_if("is_anomalie")})
    )
    job.gold(gold.sensor_rollup(readings), "fact_iot_realtime", "iot_agg_id", (),
             ["window_start", "capteur_id", "type_mesure", "ligne_production", "zone"])
    job.gold(gold.iqr_anomalies(readings), "fact_iot_anomalies", "anomalie_id")
    return job.audit_frame(with_flags=True)


def quartile_refresh(job: Job, days: int = 30) -> DataFrame:
    """Store a sketch of each sensor's values per day and return the quartiles of the last ``days`` days.

    Only days that got readings are stored anew, in partitions of their own.
    """
    readings = _drop_stamps(
        job.silver_or_clean("clean_iot_measures", lambda: silver.clean_readings(job.bronze("raw_iot_stream"), job.as_of))
    )
    sketches = materialize(daily_sketches(readings))
    if job.wh.has("iot_valeurs_jour"):
        job.wh.replace_partitions(sketches, "iot_valeurs_jour", sketches.select("jour").distinct().collect())
    else:
        job.wh.write(sketches, "gold", "iot_valeurs_jour", ("jour",))
    since = F.date_sub(_run_ts(job.as_of).cast("date"), days)
    return merged_quartiles(job.wh.read("iot_valeurs_jour").where(F.col("jour") >= since))


def active_client_refresh(job: Job) -> DataFrame:
    """Store the set of clients of each month of ``fact_ventes`` and return the active clients of all periods."""
    job.wh.write(monthly_client_sets(job.wh.read("fact_ventes")), "gold", "ventes_clients_mois")
    return active_clients(job.wh.read("ventes_clients_mois"))


def anomaly_model_refresh(job: Job) -> DataFrame:
    """Fit the k-means anomaly model on the cleaned readings, save it and write the anomalies."""
    from atelier.plans.anomaly import AnomalyModel, sensor_feature_windows

    readings = _drop_stamps(
        job.silver_or_clean("clean_iot_measures", lambda: silver.clean_readings(job.bronze("raw_iot_stream"), job.as_of))
    )
    features = materialize(sensor_feature_windows(readings))
    model = AnomalyModel.fit(features)
    place = f"{job.wh.root}/models/kmeans_anomalies"
    model.save(job.spark, place)
    job.gold(AnomalyModel.load(job.spark, place).anomalies(features), "fact_iot_anomalies_ml")
    return job.audit_frame()


def sales_forecast_refresh(job: Job) -> DataFrame:
    """Fit the trend-plus-seasonality forecast on monthly net sales and store its rows."""
    from atelier.plans.forecast import MODEL_NAME, seasonal_forecast
    from atelier.plans.measures import monthly_revenue_series

    sales = _drop_stamps(job.wh.read("fact_ventes"))
    write_forecast(job, seasonal_forecast(monthly_revenue_series(sales)), MODEL_NAME)
    return job.audit_frame()


def mail_refresh(job: Job) -> DataFrame:
    """Clean all customer mails and replace ``clean_mails_parsed``."""
    job.silver(silver.clean_mails(job.bronze("raw_mails")), "clean_mails_parsed")
    return job.audit_frame()


def order_refresh(job: Job) -> DataFrame:
    """Parse valid order payloads and quarantine the others with their errors; the audit counts both."""
    parsed, quarantine = ingest_json_orders(job.bronze("raw_json_orders"))
    job.silver(parsed, "json_orders_parsed")
    job.silver(quarantine, "json_orders_quarantine")
    return job.audit_frame()


DAILY_STEPS = (
    shared_domain_refresh,
    finance_domain_refresh,
    operations_domain_refresh,
    sales_domain_refresh,
    iot_domain_refresh,
    anomaly_model_refresh,
    sales_forecast_refresh,
)
STEP_NAMES = {"anomaly_model_refresh": "kmeans_anomalies", "sales_forecast_refresh": "seasonal_forecast"}


def daily_refresh_all(
    spark: SparkSession, bronze_dir: str, warehouse: Warehouse, as_of: str = DEFAULT_AS_OF, **job_args
) -> DataFrame:
    """Refresh every domain in order, then the anomaly model, and on the first of a month the sales forecast.

    Returns one row per step. An error ends the run; every step replaces its
    tables, so the run can simply be started again. When to start, retry or
    resume is up to whatever starts the job.
    """
    rows = []
    for order, step in enumerate(DAILY_STEPS, 1):
        due = step is not sales_forecast_refresh or dt.date.fromisoformat(as_of[:10]).day == 1
        if due:
            step(Job(spark, bronze_dir, warehouse, as_of, **job_args))
        name = STEP_NAMES.get(step.__name__, step.__name__)
        rows.append(("EXEC-" + as_of.replace("-", "")[:8], order, name, "succeeded" if due else "skipped"))
    return spark.createDataFrame(rows, STEP_SCHEMA)


# --- views ---------------------------------------------------------------------------

# Views that other domains query, and the table behind each.
VIEWS = {
    "v_marges_mensuelles": "fact_marges",
    "v_forecast_vs_reel": "fact_forecast",
    "v_bilans_comparatifs": "dim_bilans_comptables",
    "v_production_kpi": "fact_production",
    "v_supply_chain": "fact_supply_chain",
    "v_sanitaire": "fact_process_sanitaire",
    "v_ventes_performance": "fact_ventes",
    "v_grands_comptes": "dim_clients_grands_comptes",
    "v_capteurs_resume": "fact_iot_realtime",
    "v_anomalies": "fact_iot_anomalies",
    "v_clients": "dim_clients",
    "v_products": "dim_products",
    "shared_dim_clients": "dim_clients",
    "shared_dim_products": "dim_products",
    "shared_clean_clients": "clean_clients",
    "shared_clean_produits": "clean_produits",
}
# Monthly revenue of finance and sales, one above the other.
REVENUE_VIEW = """
SELECT 'finance' AS domaine, annee, mois, CAST(SUM(chiffre_affaires_ht) AS DECIMAL(38, 6)) AS montant
FROM {margins} GROUP BY annee, mois
UNION ALL
SELECT 'sales', annee, mois, CAST(SUM(ca_net_ht) AS DECIMAL(38, 6)) FROM {sales} GROUP BY annee, mois
"""


def publish_views(wh: Warehouse) -> DataFrame:
    """Create a view of every written table in ``VIEWS``, and ``v_kpi_dashboard`` with the revenue of both domains.

    Returns one row per view: its name, its table (null for the combined view)
    and the number of rows read through it.
    """
    published = [(view, name) for view, name in VIEWS.items() if wh.has(name)]
    for view, name in published:
        wh.publish(view, f"SELECT * FROM {wh.table(name)}")
    if wh.has("fact_marges") and wh.has("fact_ventes"):
        wh.publish("v_kpi_dashboard", REVENUE_VIEW.format(margins=wh.table("fact_marges"), sales=wh.table("fact_ventes")))
        published.append(("v_kpi_dashboard", None))
    rows = [(view, name, wh.spark.table(view).count()) for view, name in published]
    return wh.spark.createDataFrame(rows, "view_name STRING, table_name STRING, row_count BIGINT")
