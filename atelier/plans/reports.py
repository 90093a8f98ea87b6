"""Report datasets: the numbers behind each report page, in long form.

Every page is one DataFrame of ``(visual, axis, measure, value)``: ``axis`` is
the grouping value as text (months as ``yyyy-MM``, NULL groups as NULL) and
NULL for card totals; ``value`` is a double. Each visual is a measure
evaluated with its own grouping after the page filters; where a page's
visuals share one fact, all groupings are computed by a single
``GROUPING SETS`` aggregation, written once (it holds one row per visual
row) so that the visuals do not each re-read the fact. The visuals are
unpivoted and stacked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.operators.ranking import materialize
from atelier.plans import measures as M

REPORT_SCHEMA = "visual STRING, axis STRING, measure STRING, value DOUBLE"
# Sanitary compliance target shown on the sanitary page, in percent.
SANITARY_TARGET = 98.0


def long_form(df: DataFrame, visual: str, axis: Column | None, measures: Sequence[str]) -> DataFrame:
    """Unpivot measure columns into ``(visual, axis, measure, value)`` rows."""
    ax = F.lit(None).cast("string") if axis is None else axis.cast("string")
    base = df.select(ax.alias("axis"), *[F.col(m).cast("double").alias(m) for m in measures])
    stacked = base.unpivot("axis", list(measures), "measure", "value")
    return stacked.select(F.lit(visual).alias("visual"), "axis", "measure", F.col("value").cast("double"))


def month_text(annee: str = "annee", mois: str = "mois") -> Column:
    return F.when(
        F.col(annee).isNotNull() & F.col(mois).isNotNull(), F.format_string("%04d-%02d", F.col(annee), F.col(mois))
    )


def joined_text(*cols: str) -> Column:
    """Parts joined by ' / ', NULL parts as empty text."""
    return F.concat_ws(" / ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _stack(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- finance --------------------------------------------------------------


def report_finance_overview(
    margins: DataFrame, forecast: DataFrame, client_dim: DataFrame, where: M.Filters = None
) -> DataFrame:
    """Revenue, margin ratio and growth cards; revenue and forecast by month; gross margin by category."""
    cards_fin = M.finance_measures(margins, client_dim, by=(), where=where)
    cards_py = M.prior_year_revenue(margins, client_dim, by=(), where=where)
    cards = long_form(cards_fin, "cartes", None, ["ca_total_ht", "marge_brute_ratio"]).unionByName(
        long_form(cards_py, "cartes", None, ["croissance_ca"])
    )
    gap = M.forecast_gap(margins, forecast, client_dim, by=("annee", "mois"), where=where)
    by_month = long_form(gap, "ca_vs_forecast", month_text(), ["ca_total_ht", "forecast_ca"])
    by_cat = M.finance_measures(margins, client_dim, by=("categorie_produit",), where=where)
    cat = long_form(by_cat, "marge_par_categorie", F.col("categorie_produit"), ["marge_brute"])
    return _stack(cards, by_month, cat)


def report_margin_detail(margins: DataFrame, client_dim: DataFrame, where: M.Filters = None) -> DataFrame:
    """Revenue and margin ratio by client type and client; monthly gross-margin waterfall."""

    def measured(*by: str) -> DataFrame:
        # A client may have several rows; each of its attributes counts its revenue once.
        names = client_dim.select("client_id", *by).distinct()
        return M.finance_measures(margins.join(names, "client_id", "left"), client_dim, by=by, where=where)

    by_type, by_client = measured("type_client"), measured("type_client", "raison_sociale")
    wf = M.finance_measures(margins, client_dim, by=("mois",), where=where)
    w = Window.orderBy(F.col("mois").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wf = wf.withColumn("marge_brute_cumulee", F.sum("marge_brute").over(w))
    return _stack(
        long_form(by_type, "par_type", F.col("type_client"), ["ca_total_ht", "marge_brute_ratio"]),
        long_form(
            by_client, "par_client", joined_text("type_client", "raison_sociale"), ["ca_total_ht", "marge_brute_ratio"]
        ),
        long_form(wf, "cascade", F.col("mois"), ["marge_brute", "marge_brute_cumulee"]),
    )


def report_balance_matrix(yoy: DataFrame, where: M.Filters = None) -> DataFrame:
    """Amount and mean variation per sheet type, account and fiscal year (long form of the matrix)."""
    f = M.apply_filters(yoy, where, allowed=("annee_fiscale", "type_bilan"))
    g = f.groupBy("type_bilan", "poste_comptable", "annee_fiscale").agg(
        F.sum("montant").cast("decimal(38,2)").alias("montant"),
        F.avg(F.col("variation_pct").cast("double")).alias("variation_pct"),
    )
    return g


def balance_matrix_wide(yoy: DataFrame, years: Sequence[int]) -> DataFrame:
    """The matrix view: fiscal years pivoted into columns (values listed, so no discovery scan)."""
    return (
        yoy.groupBy("type_bilan", "poste_comptable")
        .pivot("annee_fiscale", list(years))
        .agg(F.sum("montant").alias("montant"), F.avg("variation_pct").alias("variation_pct"))
    )


def totals(measures: DataFrame) -> DataFrame:
    """The row over everything, the first grouping set; its measures are null if a filter keeps no row."""
    one = measures.sparkSession.range(1).select(F.lit(0).alias("__set"))
    return one.join(measures, "__set", "left")


# --- operations -----------------------------------------------------------


def report_production(prod: DataFrame, where: M.Filters = None) -> DataFrame:
    """Yield and incident cards, yield by date, output and incidents by line."""
    m = M.production_measures(prod, [(), ("date_production",), ("ligne_production",)], where)
    m = materialize(m)
    cards, by_date, by_line = totals(m), *(m.where(F.col("__set") == i) for i in (1, 2))
    return _stack(
        long_form(cards, "cartes", None, ["taux_rendement_moyen", "nb_incidents"]),
        long_form(
            by_date, "rendement_par_date", F.date_format("date_production", "yyyy-MM-dd"), ["taux_rendement_moyen"]
        ),
        long_form(by_line, "par_ligne", F.col("ligne_production"), ["quantite_produite", "nb_incidents"]),
    )


def report_supply(supply: DataFrame, where: M.Filters = None) -> DataFrame:
    """Delay and late-rate cards, late rate by supplier."""
    m = M.supply_measures(supply, [(), ("fournisseur_id",)], where)
    m = materialize(m)
    cards, by_sup = totals(m), m.where("__set = 1")
    return _stack(
        long_form(cards, "cartes", None, ["delai_moyen_livraison", "taux_retard"]),
        long_form(by_sup, "retard_par_fournisseur", F.col("fournisseur_id"), ["taux_retard"]),
    )


def report_sanitary(sanitary: DataFrame, where: M.Filters = None, target: float = SANITARY_TARGET) -> DataFrame:
    """Compliance against target, nonconformity and alert counts; compliance and checks by line then type."""
    m = M.sanitary_measures(sanitary, [(), ("ligne_production",), ("ligne_production", "type_controle")], where)
    m = materialize(m)
    cards, by_line, by_type = totals(m), *(m.where(F.col("__set") == i) for i in (1, 2))
    cards = cards.withColumn("objectif", F.lit(target))
    two = ["taux_conformite_sanitaire", "nb_controles"]
    return _stack(
        long_form(cards, "cartes", None, ["taux_conformite_sanitaire", "objectif", "nb_non_conformes", "nb_alertes"]),
        long_form(by_line, "par_ligne", F.col("ligne_production"), two),
        long_form(by_type, "par_ligne_type", joined_text("ligne_production", "type_controle"), two),
    )


# --- sales ----------------------------------------------------------------


def report_sales_overview(sales: DataFrame, client_dim: DataFrame, where: M.Filters = None) -> DataFrame:
    """Revenue, orders, basket and active-client cards; revenue by month and by channel."""
    m = M.sales_measures(sales, client_dim, by=[(), ("annee", "mois"), ("canal_vente",)], where=where)
    m = materialize(m)
    cards, by_month, by_canal = totals(m), *(m.where(F.col("__set") == i) for i in (1, 2))
    return _stack(
        long_form(cards, "cartes", None, ["ca_net_ht", "nb_commandes", "panier_moyen", "nb_clients_actifs"]),
        long_form(by_month, "ca_par_mois", month_text(), ["ca_net_ht"]),
        long_form(by_canal, "ca_par_canal", F.col("canal_vente"), ["ca_net_ht"]),
    )


def report_client_analysis(sales: DataFrame, client_dim: DataFrame, where: M.Filters = None) -> DataFrame:
    """Top twenty clients by net revenue and active clients per ABC class."""
    top = M.top_clients(sales, client_dim.select("client_id", "raison_sociale"), where)
    by_class = M.sales_measures(sales, client_dim, by=("categorie_abc",), where=where)
    return _stack(
        long_form(top, "top_clients", F.col("raison_sociale"), ["ca_net_ht"]),
        long_form(by_class, "clients_par_classe", F.col("categorie_abc"), ["nb_clients_actifs"]),
    )


def report_key_accounts(
    key_accounts: DataFrame, sales: DataFrame, client_dim: DataFrame, where: M.Filters = None
) -> DataFrame:
    """Class A share of net sales; monthly revenue against target; per-client tracking."""
    facts = M.apply_filters(M.with_client_class(sales, client_dim), where, allowed=("annee",))
    if where and "raison_sociale" in where:
        named = M.apply_filters(M.resolve(client_dim).select("client_id", "raison_sociale"), where, allowed=("raison_sociale",))
        facts = facts.join(named.select("client_id"), "client_id", "left_semi")
    part = facts.agg(
        M.div0(F.sum(F.when(F.col("categorie_abc") == "A", F.col("ca_net_ht"))), F.sum("ca_net_ht")).alias(
            "part_grands_comptes"
        )
    )
    ka = M.apply_filters(key_accounts, where, allowed=("annee", "raison_sociale"))
    by_month = ka.groupBy("annee", "mois").agg(
        F.sum("ca_mensuel_ht").alias("ca_mensuel_ht"), F.sum("objectif_mensuel").alias("objectif_mensuel")
    )
    per_client = ka.groupBy("raison_sociale", "annee", "mois").agg(
        F.sum("ca_mensuel_ht").alias("ca_mensuel_ht"),
        F.sum("ca_cumul_annee").alias("ca_cumul_annee"),
        F.sum("atteinte_objectif_pct").alias("atteinte_objectif_pct"),
    )
    axis = F.concat_ws(" / ", F.coalesce(F.col("raison_sociale"), F.lit("")), F.coalesce(month_text(), F.lit("")))
    return _stack(
        long_form(part, "part", None, ["part_grands_comptes"]),
        long_form(by_month, "objectif_par_mois", month_text(), ["ca_mensuel_ht", "objectif_mensuel"]),
        long_form(per_client, "suivi", axis, ["ca_mensuel_ht", "ca_cumul_annee", "atteinte_objectif_pct"]),
    )
