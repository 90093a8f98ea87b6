"""Silver to gold: dimensions and facts of the five domains.

Every function takes silver DataFrames and returns the gold rows; writing,
partitioning and surrogate ids are added by the refresh jobs. Amounts stay in
exact decimal arithmetic and are rounded half up only where a column says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.operators.aggregates import dec, exact_double_mean, exact_mean, exact_ratio_pct, month_start
from atelier.operators.dedup import conform
from atelier.operators.ranking import global_row_number, percent_rank_desc

DIM_CLIENTS = (
    "client_id INT, raison_sociale STRING, type_client STRING, ville STRING, pays STRING, "
    "date_premier_achat DATE, date_dernier_achat DATE, nb_commandes_total BIGINT, "
    "ca_cumule_ht DECIMAL(22,2), ca_12_mois DECIMAL(22,2), panier_moyen DECIMAL(22,2), "
    "categorie_abc STRING, score_fidelite DECIMAL(22,2)"
)
DIM_CLIENTS_COLD = (
    "client_id INT, raison_sociale STRING, type_client STRING, ville STRING, pays STRING, "
    "date_premier_achat DATE, date_dernier_achat DATE, nb_commandes_total BIGINT, "
    "ca_cumule_ht DECIMAL(15,2), ca_12_mois DECIMAL(15,2), panier_moyen DECIMAL(10,2), "
    "categorie_abc STRING, score_fidelite DECIMAL(5,2)"
)
DIM_PRODUCTS = (
    "produit_id INT, nom_produit STRING, categorie STRING, sous_categorie STRING, reference STRING, "
    "prix_catalogue_ht DECIMAL(10,2), unite_vente STRING, poids_kg DECIMAL(8,3), nb_ventes_total INT, "
    "ca_total_ht DECIMAL(15,2), marge_moyenne_pct DOUBLE, classement_ventes INT, is_active BOOLEAN"
)
FACT_MARGES = (
    "date_calcul DATE, annee INT, mois INT, trimestre INT, client_id INT, produit_id INT, "
    "categorie_produit STRING, chiffre_affaires_ht DECIMAL(22,2), cout_revient DECIMAL(25,4), "
    "marge_brute DECIMAL(25,4), marge_brute_pct DECIMAL(10,2), marge_nette DECIMAL(28,6), "
    "marge_nette_pct DECIMAL(10,2), volume_vendu BIGINT"
)
DIM_BILANS = (
    "bilan_id INT, annee_fiscale INT, type_bilan STRING, poste_comptable STRING, libelle STRING, "
    "montant DECIMAL(15,2), montant_n_moins_1 DECIMAL(15,2), variation_pct DECIMAL(20,2), devise STRING, "
    "date_cloture DATE"
)
MOVING_AVERAGE = "moyenne_mobile_3m"
FACT_FORECAST_MA = (
    "date_forecast DATE, horizon_mois INT, annee_cible INT, mois_cible INT, categorie_produit STRING, "
    "ca_prevu DECIMAL(22,2), ca_reel DECIMAL(22,2), ecart_pct DECIMAL(20,2), "
    "intervalle_confiance_bas DECIMAL(24,3), intervalle_confiance_haut DECIMAL(24,3), modele_utilise STRING"
)
FACT_PRODUCTION = (
    "annee INT, mois INT, semaine INT, ligne_production STRING, produit_id INT, date_production DATE, "
    "nb_ordres BIGINT, quantite_prevue_total BIGINT, quantite_produite_total BIGINT, "
    "taux_rendement_moyen DECIMAL(16,2), duree_totale_heures DECIMAL(22,2), nb_incidents BIGINT, "
    "categorie_produit STRING"
)
FACT_SUPPLY = (
    "date_periode DATE, annee INT, mois INT, fournisseur_id INT, produit_id INT, categorie_produit STRING, "
    "nb_commandes BIGINT, quantite_totale BIGINT, montant_total DECIMAL(32,2), delai_moyen_jours DECIMAL(16,1), "
    "taux_retard_pct DECIMAL(10,2), taux_conformite_pct DECIMAL(10,2)"
)
FACT_SANITARY = (
    "date_periode DATE, annee INT, mois INT, ligne_production STRING, type_controle STRING, nb_controles BIGINT, "
    "nb_conformes BIGINT, nb_non_conformes BIGINT, nb_alertes BIGINT, taux_conformite_pct DECIMAL(10,2), "
    "valeur_moyenne DECIMAL(14,4), valeur_min DECIMAL(10,4), valeur_max DECIMAL(10,4)"
)
FACT_VENTES = (
    "date_vente DATE, annee INT, mois INT, trimestre INT, client_id INT, type_client STRING, produit_id INT, "
    "categorie_produit STRING, canal_vente STRING, commercial_id INT, nb_commandes BIGINT, "
    "quantite_totale BIGINT, ca_brut_ht DECIMAL(22,2), remise_totale DECIMAL(32,6), ca_net_ht DECIMAL(33,6), "
    "panier_moyen DECIMAL(33,2)"
)
DIM_KEY_ACCOUNTS = (
    "client_id INT, raison_sociale STRING, date_periode DATE, annee INT, mois INT, ca_mensuel_ht DECIMAL(22,2), "
    "ca_cumul_annee DECIMAL(32,2), objectif_mensuel DECIMAL(24,3), atteinte_objectif_pct DECIMAL(10,2), "
    "nb_commandes BIGINT, top_produit STRING"
)
FACT_IOT_REALTIME = (
    "window_start TIMESTAMP, window_end TIMESTAMP, capteur_id STRING, type_mesure STRING, "
    "ligne_production STRING, zone STRING, valeur_moyenne DOUBLE, valeur_min DOUBLE, valeur_max DOUBLE, "
    "ecart_type DOUBLE, nb_mesures BIGINT, qualite_signal_moy DOUBLE, has_anomalie BOOLEAN"
)
FACT_IOT_ANOMALIES = (
    "event_id BIGINT, capteur_id STRING, type_mesure STRING, timestamp_detection TIMESTAMP, "
    "valeur_anomalie DOUBLE, valeur_attendue DOUBLE, ecart_pct DOUBLE, severite STRING, "
    "ligne_production STRING, zone STRING, modele_detection STRING, is_confirmee BOOLEAN"
)

# ABC classes by share of clients ranked by revenue: top 20% are A, next 30% B.
ABC_CUTS = (0.2, 0.5)
# Fixed cost and net ratios of the margin fact.
COST_RATIO = "0.65"
NET_RATIO = "0.85"
# Monthly target of a key account, as a factor of the month's revenue.
TARGET_FACTOR = "1.1"
# Width of the sensor rollup windows.
WINDOW = "5 minutes"


# --- shared ---------------------------------------------------------------


def abc_classify(df: DataFrame, value: str, out: str = "categorie_abc", cuts=ABC_CUTS) -> DataFrame:
    """Class by global percent rank of ``value`` descending: ≤ 0.2 'A', ≤ 0.5 'B', else 'C'."""
    ranked = percent_rank_desc(df, value, "__pr")
    a, b = cuts
    return ranked.withColumn(
        out, F.when(F.col("__pr") <= a, "A").when(F.col("__pr") <= b, "B").otherwise("C")
    ).drop("__pr")


def client_dimension(clients: DataFrame, orders: DataFrame, as_of: str = "2026-12-01") -> DataFrame:
    """One row per client with orders: purchase history, revenue, ABC class, loyalty score.

    All per-client figures come from one aggregate with a conditional sum for
    the trailing 12 months; client attributes are looked up afterwards.
    """
    day = F.lit(as_of).cast("date")
    recent = F.col("date_commande") >= F.add_months(day, -12)
    per_client = orders.groupBy("client_id").agg(
        F.min("date_commande").alias("date_premier_achat"),
        F.max("date_commande").alias("date_dernier_achat"),
        F.count_distinct("commande_id").alias("nb_commandes_total"),
        F.sum("montant_apres_remise").alias("ca_cumule_ht"),
        F.sum(F.when(recent, F.col("montant_apres_remise"))).alias("ca_12_mois"),
    )
    n = F.col("nb_commandes_total")
    ca = F.col("ca_cumule_ht")
    days = F.datediff(day, F.col("date_dernier_achat"))
    per_client = per_client.select(
        "*",
        F.round(ca / n.cast("decimal(20,0)"), 2).alias("panier_moyen"),
        F.round(
            dec("0.3") * n.cast("decimal(20,0)")
            - dec("0.01") * days.cast("decimal(10,0)")
            + dec("0.4") * ca / dec("10000"),
            2,
        ).alias("score_fidelite"),
    ).withColumn("ca_12_mois", F.coalesce(F.col("ca_12_mois"), F.lit(0).cast("decimal(22,2)")))
    attrs = clients.select("client_id", "raison_sociale", "type_client", "ville", "pays")
    dim = per_client.join(attrs, "client_id", "left")
    dim = abc_classify(dim, "ca_cumule_ht")
    return conform(dim, DIM_CLIENTS)


def client_dimension_cold_start(clients: DataFrame) -> DataFrame:
    """Every cleaned client with empty purchase metrics and class C."""
    zero = F.lit(0)
    df = clients.select(
        "client_id",
        "raison_sociale",
        "type_client",
        "ville",
        "pays",
        F.lit(None).cast("date").alias("date_premier_achat"),
        F.lit(None).cast("date").alias("date_dernier_achat"),
        zero.alias("nb_commandes_total"),
        zero.alias("ca_cumule_ht"),
        zero.alias("ca_12_mois"),
        zero.alias("panier_moyen"),
        F.lit("C").alias("categorie_abc"),
        zero.alias("score_fidelite"),
    )
    return conform(df, DIM_CLIENTS_COLD)


def product_dimension(products: DataFrame) -> DataFrame:
    """Product attributes with placeholder sales metrics and a rank by product id."""
    df = products.select(
        "produit_id",
        "nom_produit",
        "categorie",
        "sous_categorie",
        "reference",
        "prix_catalogue_ht",
        "unite_vente",
        "poids_kg",
        "is_active",
        F.lit(0).alias("nb_ventes_total"),
        F.lit(0).alias("ca_total_ht"),
        F.lit(35.0).alias("marge_moyenne_pct"),
    )
    df = global_row_number(df, "produit_id", "classement_ventes")
    return conform(df, DIM_PRODUCTS)


# --- finance --------------------------------------------------------------


def monthly_margins(tx: DataFrame, cost_ratio: str = COST_RATIO, net_ratio: str = NET_RATIO) -> DataFrame:
    """Monthly invoiced revenue per client with fixed-ratio cost and margins.

    Every invoice counts whatever its status, and credit notes are not netted.
    """
    inv = tx.where(F.col("type_transaction") == "facture")
    g = inv.groupBy(month_start("date_transaction").alias("date_calcul"), "client_id").agg(
        F.sum("montant_ht").alias("chiffre_affaires_ht"), F.count(F.lit(1)).alias("volume_vendu")
    )
    rev = F.col("chiffre_affaires_ht")
    cost = (dec(cost_ratio) * rev).cast("decimal(25,4)")
    gross = (rev - cost).cast("decimal(25,4)")
    net = (dec(net_ratio) * gross).cast("decimal(28,6)")
    df = g.select(
        "date_calcul",
        F.year("date_calcul").alias("annee"),
        F.month("date_calcul").alias("mois"),
        F.quarter("date_calcul").alias("trimestre"),
        "client_id",
        F.lit(None).cast("int").alias("produit_id"),
        F.lit("tous").alias("categorie_produit"),
        rev.alias("chiffre_affaires_ht"),
        cost.alias("cout_revient"),
        gross.alias("marge_brute"),
        F.round(F.try_divide(gross * dec("100"), rev), 2).alias("marge_brute_pct"),
        net.alias("marge_nette"),
        F.round(F.try_divide(net * dec("100"), rev), 2).alias("marge_nette_pct"),
        "volume_vendu",
    )
    return conform(df, FACT_MARGES)


def balance_sheet_yoy(sheets: DataFrame) -> DataFrame:
    """Each sheet line with the prior-year amount of the same account and type."""
    cur = sheets.alias("cur")
    prev = sheets.select(
        F.col("poste_comptable").alias("p_poste"),
        F.col("type_bilan").alias("p_type"),
        F.col("annee_fiscale").alias("p_annee"),
        F.col("montant").alias("montant_n_moins_1"),
    )
    j = cur.join(
        prev,
        (F.col("poste_comptable") == F.col("p_poste"))
        & (F.col("type_bilan") == F.col("p_type"))
        & (F.col("annee_fiscale") - 1 == F.col("p_annee")),
        "left",
    )
    prior = F.col("montant_n_moins_1")
    j = j.withColumn(
        "variation_pct",
        F.when(prior != 0, F.round((F.col("montant") - prior) * dec("100") / F.abs(prior), 2)),
    )
    return conform(j, DIM_BILANS)


def moving_average_forecast(tx: DataFrame, as_of: str = "2026-12-01") -> DataFrame:
    """Monthly invoiced revenue forecast as the mean of the three previous months present.

    The window runs over one row per month, so its single ordered partition
    holds a few dozen rows whatever the data size.
    """
    inv = tx.where(F.col("type_transaction") == "facture")
    monthly = inv.groupBy(
        F.year("date_transaction").alias("annee_cible"), F.month("date_transaction").alias("mois_cible")
    ).agg(F.sum("montant_ht").alias("ca_reel"))
    w = Window.orderBy(F.col("annee_cible").asc_nulls_first(), F.col("mois_cible").asc_nulls_first()).rowsBetween(
        -3, -1
    )
    prevu = F.round(exact_mean_over(F.col("ca_reel"), w), 2)
    df = monthly.withColumn("ca_prevu", prevu.cast("decimal(22,2)"))
    p = F.col("ca_prevu")
    df = df.select(
        F.lit(as_of).cast("date").alias("date_forecast"),
        F.lit(3).alias("horizon_mois"),
        "annee_cible",
        "mois_cible",
        F.lit("tous").alias("categorie_produit"),
        "ca_prevu",
        "ca_reel",
        F.when(p != 0, F.round((F.col("ca_reel") - p) * dec("100") / p, 2)).alias("ecart_pct"),
        (dec("0.9") * p).alias("intervalle_confiance_bas"),
        (dec("1.1") * p).alias("intervalle_confiance_haut"),
        F.lit(MOVING_AVERAGE).alias("modele_utilise"),
    )
    return conform(df, FACT_FORECAST_MA)


def exact_mean_over(c, w):
    """Windowed mean as an exact decimal quotient of sum and count."""
    return F.try_divide(F.sum(c).over(w).cast("decimal(28,2)"), F.count(c).over(w).cast("decimal(20,0)"))


# --- operations -----------------------------------------------------------


def _category_lookup(products: DataFrame) -> DataFrame:
    return products.select("produit_id", F.col("categorie").alias("categorie_produit"))


def production_kpis(prod: DataFrame, products: DataFrame) -> DataFrame:
    """Weekly production KPIs per line and product; aggregated before the category lookup."""
    d = F.to_date("date_debut")
    g = prod.groupBy(
        F.year(d).alias("annee"),
        F.month(d).alias("mois"),
        F.weekofyear(d).alias("semaine"),
        "ligne_production",
        "produit_id",
    ).agg(
        F.min(d).alias("date_production"),
        F.count(F.lit(1)).alias("nb_ordres"),
        F.sum("quantite_prevue").alias("quantite_prevue_total"),
        F.sum("quantite_produite").alias("quantite_produite_total"),
        F.round(exact_mean(F.col("taux_rendement"), 2), 2).alias("taux_rendement_moyen"),
        F.round(F.sum("duree_heures"), 2).alias("duree_totale_heures"),
        F.count_if(F.col("statut") == "annule").alias("nb_incidents"),
    )
    return conform(g.join(_category_lookup(products), "produit_id", "left"), FACT_PRODUCTION)


def supply_kpis(supply: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly supplier-order KPIs per supplier and product.

    Mean delay is over absolute delays, so early deliveries count as delay;
    undelivered orders count as not late.
    """
    delay = F.col("retard_jours")
    amount = F.when(
        F.col("quantite").isNotNull() & F.col("prix_unitaire").isNotNull(),
        F.col("quantite").cast("decimal(10,0)") * F.col("prix_unitaire"),
    )
    g = supply.groupBy(month_start("date_commande").alias("date_periode"), "fournisseur_id", "produit_id").agg(
        F.count(F.lit(1)).alias("nb_commandes"),
        F.sum("quantite").alias("quantite_totale"),
        F.sum(amount).alias("montant_total"),
        F.round(exact_mean(F.abs(delay)), 1).alias("delai_moyen_jours"),
        F.round(exact_ratio_pct(F.count_if(delay > 0), F.count(F.lit(1))), 2).alias("taux_retard_pct"),
        F.round(exact_ratio_pct(F.count_if(F.col("statut") == "livre"), F.count(F.lit(1))), 2).alias(
            "taux_conformite_pct"
        ),
    )
    g = g.withColumns({"annee": F.year("date_periode"), "mois": F.month("date_periode")})
    return conform(g.join(_category_lookup(products), "produit_id", "left"), FACT_SUPPLY)


def sanitary_kpis(checks: DataFrame) -> DataFrame:
    """Monthly compliance KPIs per production line and check type."""
    res = F.col("resultat")
    v = F.col("mesure_valeur")
    g = checks.groupBy(month_start("date_controle").alias("date_periode"), "ligne_production", "type_controle").agg(
        F.count(F.lit(1)).alias("nb_controles"),
        F.count_if(res == "conforme").alias("nb_conformes"),
        F.count_if(res == "non_conforme").alias("nb_non_conformes"),
        F.count_if(res == "alerte").alias("nb_alertes"),
        F.round(exact_mean(v, 4), 4).alias("valeur_moyenne"),
        F.min(v).alias("valeur_min"),
        F.max(v).alias("valeur_max"),
    )
    g = g.withColumns(
        {
            "annee": F.year("date_periode"),
            "mois": F.month("date_periode"),
            "taux_conformite_pct": F.round(exact_ratio_pct(F.col("nb_conformes"), F.col("nb_controles")), 2),
        }
    )
    return conform(g, FACT_SANITARY)


# --- sales ----------------------------------------------------------------


def sales_fact(orders: DataFrame, lines: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales per client, product, channel and rep.

    Lines are joined to orders and aggregated to the fact grain *before* the
    dimension lookups; a dimension that repeats a key multiplies the sums of
    its rows exactly as a row-level lookup would, so the result is the same
    while the big side never meets the dimensions. The line discount is taken
    again on the already discounted line amount, as the business defines it.
    """
    o = orders.select("commande_id", "client_id", "date_commande", "canal_vente", "commercial_id")
    li = lines.select("commande_id", "produit_id", "quantite", "montant_ligne_ht", "remise_ligne_pct")
    j = o.join(li, "commande_id", "inner")
    amount = F.col("montant_ligne_ht")
    pre = j.groupBy(
        month_start("date_commande").alias("date_vente"), "client_id", "produit_id", "canal_vente", "commercial_id"
    ).agg(
        F.count_distinct("commande_id").alias("nb_commandes"),
        F.sum("quantite").alias("quantite_totale"),
        F.sum(amount).alias("ca_brut_ht"),
        F.sum(amount * F.col("remise_ligne_pct") / F.lit(100)).cast("decimal(32,6)").alias("remise_totale"),
    )
    cdim = clients.groupBy("client_id", "type_client").agg(F.count(F.lit(1)).alias("__mc"))
    pdim = products.groupBy("produit_id", F.col("categorie").alias("categorie_produit")).agg(
        F.count(F.lit(1)).alias("__mp")
    )
    f = pre.join(cdim, "client_id", "left").join(pdim, "produit_id", "left")
    mult = F.coalesce(F.col("__mc"), F.lit(1)) * F.coalesce(F.col("__mp"), F.lit(1))
    f = f.withColumns(
        {
            "quantite_totale": F.col("quantite_totale") * mult,
            "ca_brut_ht": F.col("ca_brut_ht") * mult.cast("decimal(10,0)"),
            "remise_totale": F.col("remise_totale") * mult.cast("decimal(10,0)"),
        }
    )
    net = (F.col("ca_brut_ht") - F.col("remise_totale")).cast("decimal(33,6)")
    f = f.select(
        "*",
        F.year("date_vente").alias("annee"),
        F.month("date_vente").alias("mois"),
        F.quarter("date_vente").alias("trimestre"),
        net.alias("ca_net_ht"),
        F.round(net / F.col("nb_commandes").cast("decimal(20,0)"), 2).alias("panier_moyen"),
    )
    return conform(f, FACT_VENTES)


def key_accounts(orders: DataFrame, client_dim: DataFrame, target_factor: str = TARGET_FACTOR) -> DataFrame:
    """Class A clients month by month with year-to-date revenue and target attainment.

    The target is a fixed factor of the same month, so attainment is constant
    for every non-zero month; ``top_produit`` is not computed.
    """
    a = client_dim.where(F.col("categorie_abc") == "A").select("client_id", "raison_sociale")
    j = a.join(orders.select("client_id", "date_commande", "montant_apres_remise"), "client_id", "inner")
    g = j.groupBy("client_id", "raison_sociale", month_start("date_commande").alias("date_periode")).agg(
        F.sum("montant_apres_remise").alias("ca_mensuel_ht"), F.count(F.lit(1)).alias("nb_commandes")
    )
    g = g.withColumns({"annee": F.year("date_periode"), "mois": F.month("date_periode")})
    w = (
        Window.partitionBy("client_id", "raison_sociale", "annee")
        .orderBy(F.col("mois").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ca = F.col("ca_mensuel_ht")
    target = dec(target_factor) * ca
    g = g.select(
        "*",
        F.sum(ca).over(w).alias("ca_cumul_annee"),
        target.alias("objectif_mensuel"),
        F.round(F.try_divide(ca * dec("100"), target), 2).alias("atteinte_objectif_pct"),
        F.lit(None).cast("string").alias("top_produit"),
    )
    return conform(g, DIM_KEY_ACCOUNTS)


# --- iot ------------------------------------------------------------------


def sensor_rollup(readings: DataFrame, size: str = WINDOW) -> DataFrame:
    """Tumbling-window statistics per sensor, type, line and zone."""
    v = F.col("valeur")
    g = readings.groupBy(
        F.window("timestamp_capteur", size).alias("w"), "capteur_id", "type_mesure", "ligne_production", "zone"
    ).agg(
        exact_double_mean(v, 4).alias("valeur_moyenne"),
        F.round(F.min(v), 4).alias("valeur_min"),
        F.round(F.max(v), 4).alias("valeur_max"),
        F.round(F.stddev_samp(v), 4).alias("ecart_type"),
        F.count(F.lit(1)).alias("nb_mesures"),
        exact_double_mean(F.col("qualite_signal"), 2).alias("qualite_signal_moy"),
        F.bool_or("is_anomalie").alias("has_anomalie"),
    )
    g = g.withColumns({"window_start": F.col("w.start"), "window_end": F.col("w.end")})
    return conform(g, FACT_IOT_REALTIME)


def group_quartiles(df: DataFrame, keys: list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Approximate nearest-rank q1 and q3 per group (observed values).

    ``percentile_approx`` merges partial sketches, so a sensor sending a large
    share of all readings is summarised map-side instead of in one task.
    """
    return df.groupBy(*keys).agg(F.percentile_approx(value, [0.25, 0.75], accuracy).alias("__q")).select(
        *keys, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3")
    )


def iqr_anomalies(readings: DataFrame, k: float = 1.5) -> DataFrame:
    """Readings outside k interquartile ranges of their sensor and type.

    ``readings`` is read twice (quartiles per group, then each reading against
    its group's fences), so pass a written table rather than a costly plan.
    """
    keys = ["capteur_id", "type_mesure"]
    q = group_quartiles(readings, keys, "valeur").withColumnsRenamed({c: f"__{c}" for c in keys})
    cond = readings["capteur_id"].eqNullSafe(q["__capteur_id"]) & readings["type_mesure"].eqNullSafe(
        q["__type_mesure"]
    )
    j = readings.join(q, cond, "inner")
    iqr = F.col("q3") - F.col("q1")
    v = F.col("valeur")
    j = j.where((v < F.col("q1") - k * iqr) | (v > F.col("q3") + k * iqr))
    expected = (F.col("q1") + F.col("q3")) / 2
    j = j.withColumn("valeur_attendue", expected)
    ecart = F.round(F.try_divide(F.abs(v - F.col("valeur_attendue")), F.col("valeur_attendue")) * 100, 2)
    ecart = F.when(F.col("valeur_attendue") != 0, ecart)
    j = j.withColumn("ecart_pct", ecart)
    sev = F.when(F.col("ecart_pct") > 50, "critical").when(F.col("ecart_pct") > 20, "warning").otherwise("info")
    df = j.select(
        "event_id",
        "capteur_id",
        "type_mesure",
        F.col("timestamp_capteur").alias("timestamp_detection"),
        v.alias("valeur_anomalie"),
        "valeur_attendue",
        "ecart_pct",
        sev.alias("severite"),
        "ligne_production",
        "zone",
        F.lit(f"iqr_{k}").alias("modele_detection"),
        F.lit(False).alias("is_confirmee"),
    )
    return conform(df, FACT_IOT_ANOMALIES)
