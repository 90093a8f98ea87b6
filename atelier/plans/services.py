"""Service queries: the reads behind the client, finance, order and sensor endpoints.

Each takes optional parameters; an omitted parameter means no filter. Filters
are plain ``where`` clauses so that they reach the Parquet scan of a written
gold table as pushed-down predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.plans import measures as M

SEVERITIES = ("info", "warning", "critical")


def list_clients(client_dim: DataFrame, type_client: str | None = None, categorie_abc: str | None = None) -> DataFrame:
    """Clients of the dimension, optionally of one type and one ABC class."""
    df = client_dim
    if type_client is not None:
        df = df.where(F.col("type_client") == type_client)
    if categorie_abc is not None:
        df = df.where(F.col("categorie_abc") == categorie_abc)
    return df


def get_client(client_dim: DataFrame, client_id: int = 1) -> DataFrame:
    """The dimension rows of one client; no row means not found."""
    return client_dim.where(F.col("client_id") == F.lit(client_id))


def finance_kpis(
    margins: DataFrame, forecast: DataFrame, client_dim: DataFrame, annee: int | None = None
) -> DataFrame:
    """The finance measures for one year, or for all years together, as one row."""
    where = {"annee": annee} if annee is not None else None
    fin = M.finance_measures(margins, client_dim, by=(), where=where)
    py = M.prior_year_revenue(margins, client_dim, by=(), where=where).select("ca_annee_precedente", "croissance_ca")
    gap = M.forecast_gap(margins, forecast, client_dim, by=(), where=where).select("forecast_ca", "ecart_forecast")
    return M._join_one_row(M._join_one_row(fin, py), gap).select(
        "ca_total_ht",
        "marge_brute",
        "marge_brute_ratio",
        "marge_nette",
        "marge_nette_ratio",
        "ca_annee_precedente",
        "croissance_ca",
        "forecast_ca",
        "ecart_forecast",
    )


def list_orders(orders: DataFrame, client_id: int | None = None, statut: str | None = None) -> DataFrame:
    """Cleaned sales orders, optionally of one client and one status."""
    df = orders
    if client_id is not None:
        df = df.where(F.col("client_id") == F.lit(client_id))
    if statut is not None:
        df = df.where(F.col("statut_commande") == statut)
    return df


def recent_measures(
    rollup: DataFrame, capteur_id: str | None = None, minutes: int = 30, as_of: str = "2026-12-01 00:00:00"
) -> DataFrame:
    """Rollup windows starting strictly after ``as_of`` − ``minutes``, optionally of one sensor."""
    since = F.lit(as_of).cast("timestamp") - F.make_interval(mins=F.lit(minutes))
    df = rollup.where(F.col("window_start") > since)
    if capteur_id is not None:
        df = df.where(F.col("capteur_id") == capteur_id)
    return df


def list_anomalies(anomalies: DataFrame, severite: str | None = None) -> DataFrame:
    """IQR anomalies, optionally of one severity; an unknown severity gives no rows."""
    if severite is None:
        return anomalies
    return anomalies.where(F.col("severite") == severite)
