"""Each query against its independent DuckDB statement, on small tables and on the odd tables."""

import pytest
from oracle import compare

from atelier.plans import from_bronze
from atelier.plans import gold_sql, silver_sql
from atelier.streaming import dashboard_sql

CASES = {
    "clean_clients": silver_sql.CLEAN_CLIENTS,
    "clean_products": silver_sql.CLEAN_PRODUCTS,
    "clean_transactions": silver_sql.CLEAN_TRANSACTIONS,
    "clean_balance_sheets": silver_sql.CLEAN_BALANCE_SHEETS,
    "clean_production": silver_sql.CLEAN_PRODUCTION,
    "clean_supply": silver_sql.CLEAN_SUPPLY,
    "clean_sanitary": silver_sql.CLEAN_SANITARY,
    "clean_orders": silver_sql.CLEAN_ORDERS,
    "clean_order_lines": silver_sql.CLEAN_ORDER_LINES,
    "clean_readings": silver_sql.CLEAN_READINGS,
    "clean_mails": silver_sql.CLEAN_MAILS,
    "client_dimension": gold_sql.CLIENT_DIMENSION,
    "product_dimension": gold_sql.PRODUCT_DIMENSION,
    "monthly_margins": gold_sql.MONTHLY_MARGINS,
    "balance_sheet_yoy": gold_sql.BALANCE_SHEET_YOY,
    "moving_average_forecast": gold_sql.MOVING_AVERAGE_FORECAST,
    "production_kpis": gold_sql.PRODUCTION_KPIS,
    "supply_kpis": gold_sql.SUPPLY_KPIS,
    "sanitary_kpis": gold_sql.SANITARY_KPIS,
    "sales_fact": gold_sql.SALES_FACT,
    "key_accounts": gold_sql.KEY_ACCOUNTS,
    "sensor_rollup": gold_sql.SENSOR_ROLLUP,
    "top_clients": gold_sql.TOP_CLIENTS,
    "monthly_revenue_series": gold_sql.MONTHLY_REVENUE_SERIES,
    "cross_domain_revenue": gold_sql.CROSS_DOMAIN_REVENUE,
    "top10_client_sales": gold_sql.TOP10_CLIENT_SALES,
    "sales_measures": gold_sql.SALES_MEASURES,
    "finance_measures": gold_sql.FINANCE_MEASURES,
    "prior_year_revenue": gold_sql.PRIOR_YEAR_REVENUE,
    "operations_measures": gold_sql.OPERATIONS_MEASURES,
    "iqr_anomalies": gold_sql.IQR_ANOMALIES,
    "build_alerts": gold_sql.BUILD_ALERTS,
    "forecast_gap": gold_sql.FORECAST_GAP,
    "key_account_share": gold_sql.KEY_ACCOUNT_SHARE,
    "sensor_feature_windows": gold_sql.SENSOR_FEATURE_WINDOWS,
    "client_dimension_cold_start": gold_sql.CLIENT_DIMENSION_COLD_START,
    "list_clients": gold_sql.LIST_CLIENTS,
    "get_client": gold_sql.GET_CLIENT,
    "list_orders": gold_sql.LIST_ORDERS,
    "export_client_documents": gold_sql.EXPORT_CLIENT_DOCUMENTS,
    "list_anomalies": gold_sql.LIST_ANOMALIES,
    "recent_measures": gold_sql.RECENT_MEASURES,
    "report_balance_matrix": gold_sql.REPORT_BALANCE_MATRIX,
    "finance_kpis": gold_sql.FINANCE_KPIS,
    "report_sales_overview": gold_sql.REPORT_SALES_OVERVIEW,
    "report_sanitary": gold_sql.REPORT_SANITARY,
    "conform_silver_tables": silver_sql.CONFORM_SILVER_TABLES,
    "report_production": gold_sql.REPORT_PRODUCTION,
    "report_supply": gold_sql.REPORT_SUPPLY,
    "report_client_analysis": gold_sql.REPORT_CLIENT_ANALYSIS,
    "report_key_accounts": gold_sql.REPORT_KEY_ACCOUNTS,
    "report_finance_overview": gold_sql.REPORT_FINANCE_OVERVIEW,
    "report_margin_detail": gold_sql.REPORT_MARGIN_DETAIL,
    "gauge_temperature": dashboard_sql.GAUGE_TEMPERATURE,
    "gauge_pressure": dashboard_sql.GAUGE_PRESSURE,
    "gauge_humidity": dashboard_sql.GAUGE_HUMIDITY,
    "minute_timeline": dashboard_sql.MINUTE_TIMELINE,
    "zone_heatmap": dashboard_sql.ZONE_HEATMAP,
    "count_above_p99": dashboard_sql.COUNT_ABOVE_P99,
    "latest_events": dashboard_sql.LATEST_EVENTS,
    "grade_by_threshold": dashboard_sql.GRADE_BY_THRESHOLD,
    "export_recent_events": dashboard_sql.EXPORT_RECENT_EVENTS,
    "sensor_stream_ingest": dashboard_sql.SENSOR_STREAM_INGEST,
    "stream_tumbling_stats": dashboard_sql.STREAM_TUMBLING_STATS,
    "load_incremental": dashboard_sql.LOAD_INCREMENTAL,
    "changed_order_lines": dashboard_sql.CHANGED_ORDER_LINES,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small, name):
    assert compare(getattr(from_bronze, name)(spark, small), small, CASES[name]) == []


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    assert compare(getattr(from_bronze, name)(spark, odd), odd, CASES[name]) == []
