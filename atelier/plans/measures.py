"""Business measures: aggregates evaluated for any grouping and filter.

A measure is an ordinary ``groupBy(*by).agg(...)`` over a gold fact, after
filters given as ``{column: value or values}``. Filters on dimension columns
reach the fact through a lookup of the dimension attribute. Ratios are
computed after aggregation with ``div0`` (0 when the denominator is 0 or
NULL) and are fractions, not percentages. Measures that change their own
filter context (prior year, key-account share, top ten) compute a second
aggregate and join it back on the group keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.operators.aggregates import dec, div0
from atelier.operators.dedup import conform

Filters = Mapping[str, object] | None

# Net margin as a share of gross margin.
NET_RATIO = "0.85"
# Number of best clients summed by the top-clients revenue measure.
TOP_N = 10


def _values(v) -> list:
    return list(v) if isinstance(v, (list, tuple, set, frozenset)) else [v]


def apply_filters(
    df: DataFrame, where: Filters, allowed: Sequence[str] | None = None, strict: bool = False
) -> DataFrame:
    """Keep rows whose columns take one of the given values; a NULL value in the list matches NULL.

    Filters outside ``allowed`` don't reach this fact and are skipped, or, if
    ``strict``, are an error.
    """
    unknown = sorted(set(where or {}) - set(allowed or where or {}))
    if strict and unknown:
        raise ValueError(f"no such filter: {', '.join(unknown)}")
    for col, vals in (where or {}).items():
        if allowed is not None and col not in allowed:
            continue
        vals = _values(vals)
        non_null = [v for v in vals if v is not None]
        cond = F.col(col).isin(non_null) if non_null else F.lit(False)
        if len(non_null) < len(vals):
            cond = cond | F.col(col).isNull()
        df = df.where(cond)
    return df


def _drop(where: Filters, *cols: str) -> dict:
    return {k: v for k, v in (where or {}).items() if k not in cols}


def resolve(dim):
    """A dimension given as a DataFrame or as a function building it on first need.

    Building the client dimension ranks every client; measures that do not
    filter or group on the class never ask for it.
    """
    return dim() if callable(dim) else dim


def with_client_class(fact: DataFrame, client_dim) -> DataFrame:
    """Attach ``categorie_abc`` by client id; a client missing from the dimension has NULL class."""
    classes = resolve(client_dim).select("client_id", "categorie_abc").dropDuplicates()
    return fact.join(classes, "client_id", "left")


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on null-safe equality of ``keys``, keeping one copy of each key."""
    if not keys:
        return _join_one_row(left, right)
    r = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"__r_{k}"])
    j = left.join(r, cond, how)
    if how == "full":
        j = j.withColumns({k: F.coalesce(F.col(k), F.col(f"__r_{k}")) for k in keys})
    return j.drop(*[f"__r_{k}" for k in keys])


def _join_one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to another one-row aggregate."""
    lk = left.withColumn("__one", F.lit(1))
    rk = right.withColumn("__one", F.lit(1))
    return lk.join(rk, "__one", "full").drop("__one")


def grouping_sets(df: DataFrame, sets: Sequence[Sequence[str]], aggs: list[Column]) -> tuple[DataFrame, list[str]]:
    """One aggregation over several groupings (``GROUPING SETS``), so a report page
    reads its fact once. Adds ``__set``, the position of each row's grouping in ``sets``.
    """
    cols = []
    for keys in sets:
        for c in keys:
            if c not in cols:
                cols.append(c)
    gid_of = {}
    for i, keys in enumerate(sets):
        gid = sum(1 << (len(cols) - 1 - j) for j, c in enumerate(cols) if c not in keys)
        gid_of[gid] = i
    g = df.groupingSets([list(k) for k in sets], *cols).agg(*aggs, F.grouping_id().alias("__gid"))
    which = None
    for gid, i in gid_of.items():
        which = F.when(F.col("__gid") == gid, F.lit(i)) if which is None else which.when(F.col("__gid") == gid, F.lit(i))
    return g.withColumn("__set", which).drop("__gid"), cols


# --- finance --------------------------------------------------------------

# Columns the finance and sales measures can be filtered on.
FINANCE_FILTERS = ("annee", "trimestre", "mois", "categorie_abc", "client_id")


def _finance_facts(margins: DataFrame, client_dim: DataFrame, where: Filters, by: Sequence[str] = ()) -> DataFrame:
    facts = margins
    if "categorie_abc" in {*(where or {}), *by} and "categorie_abc" not in margins.columns:
        facts = with_client_class(facts, client_dim)
    return facts


def finance_measures(
    margins: DataFrame, client_dim: DataFrame, by: Sequence[str] = ("annee", "mois"), where: Filters = None
) -> DataFrame:
    """Revenue, gross and net margin and their ratios over the margins fact."""
    facts = apply_filters(_finance_facts(margins, client_dim, where, by), where, FINANCE_FILTERS, strict=True)
    g = facts.groupBy(*by).agg(
        F.sum("chiffre_affaires_ht").alias("ca_total_ht"), F.sum("cout_revient").alias("__cout")
    )
    ca = F.col("ca_total_ht")
    gross = (ca - F.col("__cout")).cast("decimal(38,4)")
    net = (dec(NET_RATIO) * gross).cast("decimal(38,6)")
    g = g.select(
        *by,
        ca.cast("decimal(38,2)").alias("ca_total_ht"),
        gross.alias("marge_brute"),
        div0(gross, ca).alias("marge_brute_ratio"),
        net.alias("marge_nette"),
        div0(net, ca).alias("marge_nette_ratio"),
    )
    return g


def prior_year_revenue(
    margins: DataFrame, client_dim: DataFrame, by: Sequence[str] = ("annee", "mois"), where: Filters = None
) -> DataFrame:
    """Revenue against the same period a year earlier and the growth ratio.

    The prior-year facts are shifted forward 12 months before date filters, so
    a year filter selects the current rows while class and quarter filters
    apply to both years.
    """
    facts = _finance_facts(margins, client_dim, where)
    cur = apply_filters(facts, where).groupBy(*by).agg(F.sum("chiffre_affaires_ht").alias("ca_total_ht"))
    shifted = facts.withColumns(
        {"annee": F.col("annee") + 1, "date_calcul": F.add_months("date_calcul", 12)}
    )
    prev = apply_filters(shifted, where).groupBy(*by).agg(F.sum("chiffre_affaires_ht").alias("ca_annee_precedente"))
    if by:
        j = cur.join(prev, list(by), "left")
    else:
        j = _join_one_row(cur, prev)
    ca, p = F.col("ca_total_ht"), F.col("ca_annee_precedente")
    return j.select(
        *by,
        ca.cast("decimal(38,2)").alias("ca_total_ht"),
        p.cast("decimal(38,2)").alias("ca_annee_precedente"),
        div0(F.coalesce(ca, F.lit(0)) - p, p).alias("croissance_ca"),
    )


def forecast_gap(
    margins: DataFrame,
    forecast: DataFrame,
    client_dim: DataFrame,
    by: Sequence[str] = ("annee", "mois"),
    where: Filters = None,
) -> DataFrame:
    """Invoiced revenue against the forecast for the same target month.

    Client filters reach the actual revenue only; the forecast has no client.
    """
    actual = apply_filters(_finance_facts(margins, client_dim, where), where)
    actual = actual.groupBy(*by).agg(F.sum("chiffre_affaires_ht").alias("ca_total_ht"))
    fc = forecast.withColumnsRenamed({"annee_cible": "annee", "mois_cible": "mois"})
    fc = fc.withColumn("trimestre", F.quarter(F.make_date("annee", "mois", F.lit(1))))
    fc = apply_filters(fc, _drop(where, "categorie_abc", "client_id"), allowed=("annee", "mois", "trimestre"))
    fc = fc.groupBy(*by).agg(F.sum("ca_prevu").alias("forecast_ca"))
    j = _join_on(actual, fc, list(by), "full")
    ca, f = F.col("ca_total_ht"), F.col("forecast_ca")
    return j.select(
        *by,
        ca.cast("decimal(38,2)").alias("ca_total_ht"),
        f.cast("decimal(38,2)").alias("forecast_ca"),
        div0(F.coalesce(ca, F.lit(0)) - f, f).alias("ecart_forecast"),
    )


# --- operations -----------------------------------------------------------


def _grouped(df: DataFrame, by, aggs: list[Column]) -> DataFrame:
    """``by`` is one grouping (a sequence of columns) or several (a list of sequences)."""
    if by and not isinstance(by[0], str):
        return grouping_sets(df, by, aggs)[0]
    return df.groupBy(*by).agg(*aggs)


def production_measures(prod: DataFrame, by, where: Filters = None) -> DataFrame:
    f = apply_filters(prod, where, allowed=("annee", "mois", "ligne_production", "produit_id", "semaine"))
    g = _grouped(
        f,
        by,
        [
            F.avg(F.col("taux_rendement_moyen").cast("double")).alias("taux_rendement_moyen"),
            F.sum("nb_incidents").alias("nb_incidents"),
            F.sum("nb_ordres").alias("nb_ordres"),
            F.sum("quantite_produite_total").alias("quantite_produite"),
        ],
    )
    return g.withColumn("taux_incidents", div0(F.col("nb_incidents"), F.col("nb_ordres")))


def supply_measures(supply: DataFrame, by, where: Filters = None) -> DataFrame:
    f = apply_filters(supply, where, allowed=("annee", "mois", "fournisseur_id", "produit_id"))
    return _grouped(
        f,
        by,
        [
            F.avg(F.col("delai_moyen_jours").cast("double")).alias("delai_moyen_livraison"),
            F.avg(F.col("taux_retard_pct").cast("double")).alias("taux_retard"),
        ],
    )


def sanitary_measures(sanitary: DataFrame, by, where: Filters = None) -> DataFrame:
    f = apply_filters(sanitary, where, allowed=("annee", "mois", "ligne_production", "type_controle"))
    return _grouped(
        f,
        by,
        [
            F.avg(F.col("taux_conformite_pct").cast("double")).alias("taux_conformite_sanitaire"),
            F.sum("nb_non_conformes").alias("nb_non_conformes"),
            F.sum("nb_alertes").alias("nb_alertes"),
            F.sum("nb_controles").alias("nb_controles"),
        ],
    )


OPERATIONS_MEASURES = (
    "annee INT, mois INT, taux_rendement_moyen DOUBLE, nb_incidents BIGINT, nb_ordres BIGINT, "
    "quantite_produite BIGINT, taux_incidents DOUBLE, delai_moyen_livraison DOUBLE, taux_retard DOUBLE, "
    "taux_conformite_sanitaire DOUBLE, nb_non_conformes BIGINT, nb_alertes BIGINT"
)


def operations_measures(
    prod: DataFrame, supply: DataFrame, sanitary: DataFrame, where: Filters = None
) -> DataFrame:
    """Production, supply and sanitary measures per month; a fact without rows
    for a month leaves its measures NULL. Line filters reach production and
    sanitary checks only."""
    by = ["annee", "mois"]
    p = production_measures(prod, by, where)
    s = supply_measures(supply, by, where)
    q = sanitary_measures(sanitary, by, where).drop("nb_controles")
    j = _join_on(_join_on(p, s, by, "full"), q, by, "full")
    return conform(j, OPERATIONS_MEASURES)


# --- sales ----------------------------------------------------------------

SALES_FILTERS = ("annee", "trimestre", "mois", "type_client", "canal_vente", "categorie_abc", "categorie_produit")


def _sales_facts(sales: DataFrame, client_dim: DataFrame, where: Filters, by: Sequence[str] = ()) -> DataFrame:
    if (where and "categorie_abc" in where) or "categorie_abc" in by:
        return with_client_class(sales, client_dim)
    return sales


def active_clients(client_col: str = "client_id") -> Column:
    """Distinct clients, a NULL id counting as one more value."""
    c = F.col(client_col)
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def sales_measures(
    sales: DataFrame,
    client_dim: DataFrame,
    by: Sequence[str] = ("annee", "mois"),
    where: Filters = None,
) -> DataFrame:
    """Net revenue, orders, volume, basket, active clients and revenue per client."""
    several = bool(by) and not isinstance(by[0], str)
    flat = [c for keys in by for c in keys] if several else list(by)
    facts = apply_filters(_sales_facts(sales, client_dim, where, flat), where, SALES_FILTERS, strict=True)
    g = _grouped(
        facts,
        by,
        [
            F.sum("ca_net_ht").alias("ca_net_ht"),
            F.sum("nb_commandes").alias("nb_commandes"),
            F.sum("quantite_totale").alias("volume_total"),
            active_clients().alias("nb_clients_actifs"),
        ],
    )
    ca = F.col("ca_net_ht")
    keys = [c for c in g.columns if c not in ("ca_net_ht", "nb_commandes", "volume_total", "nb_clients_actifs")]
    return g.select(
        *keys,
        ca.cast("decimal(38,6)").alias("ca_net_ht"),
        F.col("nb_commandes").cast("bigint").alias("nb_commandes"),
        F.col("volume_total").cast("bigint").alias("volume_total"),
        div0(ca, F.col("nb_commandes")).alias("panier_moyen"),
        F.col("nb_clients_actifs").cast("bigint").alias("nb_clients_actifs"),
        div0(ca, F.col("nb_clients_actifs")).alias("ca_par_client"),
    )


def key_account_share(
    sales: DataFrame, client_dim, by: Sequence[str] = ("annee", "categorie_abc"), where: Filters = None
) -> DataFrame:
    """Share of net sales made by class A clients.

    The numerator replaces any class filter with class A and keeps the other
    filters, so on a class B row it compares A's sales with B's and can exceed 1.
    The fact is aggregated once per group and class under the other filters;
    numerator and denominator are both read from that small aggregate.
    """
    keys = [k for k in by if k != "categorie_abc"]
    facts = apply_filters(with_client_class(sales, client_dim), _drop(where, "categorie_abc"), SALES_FILTERS)
    from atelier.operators.ranking import materialize

    base = materialize(facts.groupBy(*keys, "categorie_abc").agg(F.sum("ca_net_ht").alias("__ca")))
    den = apply_filters(base, where, ("categorie_abc",)).groupBy(*by).agg(F.sum("__ca").alias("__den"))
    num = base.where(F.col("categorie_abc") == "A").groupBy(*keys).agg(F.sum("__ca").alias("__num"))
    j = _join_on(den, num, keys, "left") if keys else _join_one_row(den, num)
    return j.select(*by, div0(F.col("__num"), F.col("__den")).alias("part_grands_comptes"))


def top10_client_sales(
    sales: DataFrame, by: Sequence[str] = ("annee",), where: Filters = None, n: int = TOP_N
) -> DataFrame:
    """Revenue of the ``n`` best clients per group, ties at the last place included.

    Client-dimension filters are ignored. The ``rank() <= n`` filter becomes a
    partial ``WindowGroupLimit`` before the shuffle, so each group ships at
    most its top clients per map partition.
    """
    facts = apply_filters(sales, _drop(where, "type_client", "categorie_abc"))
    per_client = facts.groupBy(*by, "client_id").agg(F.sum("ca_net_ht").alias("__rev"))
    w = Window.partitionBy(*by).orderBy(F.col("__rev").desc_nulls_last())
    top = per_client.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") <= n)
    return top.groupBy(*by).agg(F.sum("__rev").cast("decimal(38,6)").alias("ca_top10"))


def top_clients(
    sales: DataFrame, client_dim: DataFrame, where: Filters = None, n: int = 20
) -> DataFrame:
    """The ``n`` client names with the highest net revenue, ties by name.

    Clients sharing a name are summed; a NULL name is not listed.
    """
    facts = apply_filters(sales, where)
    names = client_dim.select("client_id", "raison_sociale").where(F.col("raison_sociale").isNotNull()).distinct()
    per_client = facts.groupBy("client_id").agg(F.sum("ca_net_ht").alias("__rev"))
    per_name = per_client.join(names, "client_id", "inner").groupBy("raison_sociale").agg(
        F.sum("__rev").alias("ca_net_ht")
    )
    best = per_name.orderBy(F.col("ca_net_ht").desc_nulls_last(), F.col("raison_sociale").asc()).limit(n)
    w = Window.orderBy(F.col("ca_net_ht").desc_nulls_last(), F.col("raison_sociale").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rang"),
        "raison_sociale",
        F.col("ca_net_ht").cast("decimal(38,6)").alias("ca_net_ht"),
    )


def monthly_revenue_series(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Net revenue per month (and per key), in date order; months without sales are absent."""
    g = sales.groupBy(*keys, "annee", "mois").agg(F.sum("ca_net_ht").cast("decimal(38,6)").alias("ca_net_ht"))
    g = g.withColumn("ds", F.make_date("annee", "mois", F.lit(1)))
    return g.select(*keys, "ds", "annee", "mois", "ca_net_ht").orderBy(*keys, F.col("ds").asc_nulls_first())


def cross_domain_revenue(margins: DataFrame, sales: DataFrame) -> DataFrame:
    """Monthly finance revenue and monthly net sales stacked, labelled by domain."""
    fin = margins.groupBy("annee", "mois").agg(F.sum("chiffre_affaires_ht").cast("decimal(38,6)").alias("montant"))
    sal = sales.groupBy("annee", "mois").agg(F.sum("ca_net_ht").cast("decimal(38,6)").alias("montant"))
    return fin.select(F.lit("finance").alias("domaine"), "annee", "mois", "montant").unionByName(
        sal.select(F.lit("sales").alias("domaine"), "annee", "mois", "montant")
    )
