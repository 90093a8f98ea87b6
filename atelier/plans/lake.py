"""Datasets computed from a folder of bronze tables.

``Lake`` wires the cleaners and gold builders together over one bronze
folder, so that every dataset of the lakehouse can be derived on demand from
the raw tables (``lake.client_dimension()`` runs C8, C1 and the dimension).
The nightly refresh jobs use the same wiring but read the silver tables they
have just written instead of recomputing them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from atelier.plans import gold, silver
from atelier.sources.bronze import scan_table

DEFAULT_AS_OF = "2026-12-01"


class Lake:
    """Lazily derived silver and gold DataFrames over one bronze folder."""

    def __init__(
        self, spark: SparkSession, bronze_dir: str, as_of: str = DEFAULT_AS_OF, shared: tuple[str, ...] = ()
    ):
        """``shared`` names tables that the requested datasets read more than once;
        those are written once (to the checkpoint folder) instead of being
        computed again for every reader."""
        self.spark = spark
        self.bronze_dir = bronze_dir
        self.as_of = as_of
        self.shared = set(shared)
        self._raw: dict[str, DataFrame] = {}

    def _once(self, name: str, df: DataFrame) -> DataFrame:
        from atelier.operators.ranking import materialize

        return materialize(df) if name in self.shared else df

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = scan_table(self.spark, self.bronze_dir, name)
        return self._raw[name]

    # silver
    @cached_property
    def clean_clients(self) -> DataFrame:
        return silver.clean_clients(self.raw("raw_clients"))

    @cached_property
    def clean_products(self) -> DataFrame:
        return silver.clean_products(self.raw("raw_produits"))

    @cached_property
    def clean_transactions(self) -> DataFrame:
        return self._once("clean_transactions", silver.clean_transactions(self.raw("raw_erp_finance")))

    @cached_property
    def clean_balance_sheets(self) -> DataFrame:
        return silver.clean_balance_sheets(self.raw("raw_erp_bilans"))

    @cached_property
    def clean_production(self) -> DataFrame:
        return silver.clean_production(self.raw("raw_erp_operations"))

    @cached_property
    def clean_supply(self) -> DataFrame:
        return silver.clean_supply(self.raw("raw_supply_chain"))

    @cached_property
    def clean_sanitary(self) -> DataFrame:
        return silver.clean_sanitary(self.raw("raw_process_sanitaire"))

    @cached_property
    def clean_orders(self) -> DataFrame:
        return self._once("clean_orders", silver.clean_orders(self.raw("raw_erp_sales"), self.raw("raw_sales_lines")))

    @cached_property
    def clean_order_lines(self) -> DataFrame:
        return self._once("clean_order_lines", silver.clean_order_lines(self.raw("raw_sales_lines")))

    @cached_property
    def clean_readings(self) -> DataFrame:
        return self._once("clean_readings", silver.clean_readings(self.raw("raw_iot_stream"), self.as_of))

    @cached_property
    def clean_mails(self) -> DataFrame:
        return silver.clean_mails(self.raw("raw_mails"))

    # gold
    @cached_property
    def client_dimension(self) -> DataFrame:
        return gold.client_dimension(self.clean_clients, self.clean_orders, self.as_of)

    @cached_property
    def product_dimension(self) -> DataFrame:
        return gold.product_dimension(self.clean_products)

    @cached_property
    def monthly_margins(self) -> DataFrame:
        return self._once("monthly_margins", gold.monthly_margins(self.clean_transactions))

    @cached_property
    def balance_sheet_yoy(self) -> DataFrame:
        return gold.balance_sheet_yoy(self.clean_balance_sheets)

    @cached_property
    def moving_average_forecast(self) -> DataFrame:
        return gold.moving_average_forecast(self.clean_transactions, self.as_of)

    @cached_property
    def production_kpis(self) -> DataFrame:
        return gold.production_kpis(self.clean_production, self.clean_products)

    @cached_property
    def supply_kpis(self) -> DataFrame:
        return gold.supply_kpis(self.clean_supply, self.clean_products)

    @cached_property
    def sanitary_kpis(self) -> DataFrame:
        return gold.sanitary_kpis(self.clean_sanitary)

    @cached_property
    def sales_fact(self) -> DataFrame:
        # Every client of the fact has orders, and the client dimension holds, for a
        # client with orders, exactly its cleaned client rows (or one empty row);
        # likewise the product dimension carries the cleaned product rows. Looking
        # up the cleaned tables gives the same rows without ranking the clients.
        return gold.sales_fact(self.clean_orders, self.clean_order_lines, self.clean_clients, self.clean_products)

    def client_dimension_on_demand(self):
        """The client dimension as a function, for measures that may not need it."""
        return lambda: self.client_dimension

    @cached_property
    def client_names(self) -> DataFrame:
        """Client id to name for clients with sales (same pairs as in the client dimension)."""
        return self.clean_clients.select("client_id", "raison_sociale")

    @cached_property
    def key_accounts(self) -> DataFrame:
        return gold.key_accounts(self.clean_orders, self.client_dimension)

    @cached_property
    def sensor_rollup(self) -> DataFrame:
        return gold.sensor_rollup(self.clean_readings)

    @cached_property
    def iqr_anomalies(self) -> DataFrame:
        # Readings are read twice (group quartiles, then each reading against
        # them); writing them once avoids deduplicating the stream twice.
        from atelier.operators.ranking import materialize

        readings = self.clean_readings if "clean_readings" in self.shared else materialize(self.clean_readings)
        return gold.iqr_anomalies(readings)
