"""The gold tables and their measures written as DuckDB SQL over the bronze tables.

Independent statements used to check the Spark plans. Silver tables come in as
common table expressions from ``silver_sql``; half-up rounding of quotients is
done in exact integer arithmetic.
"""

from __future__ import annotations

from atelier.plans.silver_sql import (
    CLEAN_BALANCE_SHEETS,
    CLEAN_CLIENTS,
    CLEAN_ORDER_LINES,
    CLEAN_ORDERS,
    CLEAN_PRODUCTION,
    CLEAN_PRODUCTS,
    CLEAN_READINGS,
    CLEAN_SANITARY,
    CLEAN_SUPPLY,
    CLEAN_TRANSACTIONS,
    _half_up_div,
    _scaled,
)

CLIENT_DIMENSION_CTE = f"""
clean_clients AS ({CLEAN_CLIENTS}),
clean_orders AS ({CLEAN_ORDERS}),
per_client AS (
  SELECT client_id, min(date_commande) AS date_premier_achat, max(date_commande) AS date_dernier_achat,
         count(DISTINCT commande_id) AS nb_commandes_total, sum(montant_apres_remise) AS ca_cumule_ht,
         coalesce(sum(CASE WHEN date_commande >= DATE '2025-12-01' THEN montant_apres_remise END), 0) AS ca_12_mois
  FROM clean_orders GROUP BY client_id),
joined AS (
  SELECT p.*, c.raison_sociale, c.type_client, c.ville, c.pays
  FROM per_client p LEFT JOIN clean_clients c ON c.client_id = p.client_id),
ranked AS (
  SELECT *, percent_rank() OVER (ORDER BY ca_cumule_ht DESC NULLS LAST) AS pr FROM joined),
client_dimension AS (
  SELECT client_id, raison_sociale, type_client, ville, pays, date_premier_achat, date_dernier_achat,
         nb_commandes_total, ca_cumule_ht::DECIMAL(22,2) AS ca_cumule_ht, ca_12_mois::DECIMAL(22,2) AS ca_12_mois,
         {_half_up_div(_scaled('ca_cumule_ht', 2), 'nb_commandes_total * 100', 2)}::DECIMAL(22,2) AS panier_moyen,
         CASE WHEN pr <= 0.2 THEN 'A' WHEN pr <= 0.5 THEN 'B' ELSE 'C' END AS categorie_abc,
         {_half_up_div(
             "nb_commandes_total * 3000000 - (DATE '2026-12-01' - date_dernier_achat) * 100000 + "
             + _scaled('ca_cumule_ht', 2) + " * 4",
             '10000000', 2)}::DECIMAL(22,2) AS score_fidelite
  FROM ranked)
"""

CLIENT_DIMENSION = f"WITH {CLIENT_DIMENSION_CTE} SELECT * FROM client_dimension"

PRODUCT_DIMENSION_CTE = f"""
clean_products AS ({CLEAN_PRODUCTS}),
product_dimension AS (
  SELECT produit_id, nom_produit, categorie, sous_categorie, reference, prix_catalogue_ht, unite_vente, poids_kg,
         0 AS nb_ventes_total, 0::DECIMAL(15,2) AS ca_total_ht, 35.0::DOUBLE AS marge_moyenne_pct,
         row_number() OVER (ORDER BY produit_id)::INTEGER AS classement_ventes, is_active
  FROM clean_products)
"""

PRODUCT_DIMENSION = f"WITH {PRODUCT_DIMENSION_CTE} SELECT * FROM product_dimension"

MONTHLY_MARGINS_CTE = f"""
clean_transactions AS ({CLEAN_TRANSACTIONS}),
mm_g AS (
  SELECT date_trunc('month', date_transaction)::DATE AS date_calcul, client_id,
         sum(montant_ht) AS ca, count(*) AS volume_vendu
  FROM clean_transactions WHERE type_transaction = 'facture' GROUP BY 1, 2),
monthly_margins AS (
  SELECT date_calcul, year(date_calcul)::INTEGER AS annee, month(date_calcul)::INTEGER AS mois,
         quarter(date_calcul)::INTEGER AS trimestre, client_id, NULL::INTEGER AS produit_id,
         'tous' AS categorie_produit, ca::DECIMAL(22,2) AS chiffre_affaires_ht,
         (ca * 0.65)::DECIMAL(25,4) AS cout_revient, (ca * 0.35)::DECIMAL(25,4) AS marge_brute,
         {_half_up_div(_scaled('ca * 0.35', 4) + ' * 100', _scaled('ca', 2) + ' * 100', 2)}::DECIMAL(10,2)
           AS marge_brute_pct,
         (ca * 0.35 * 0.85)::DECIMAL(28,6) AS marge_nette,
         {_half_up_div(_scaled('ca * 0.35 * 0.85', 6) + ' * 100', _scaled('ca', 2) + ' * 10000', 2)}::DECIMAL(10,2)
           AS marge_nette_pct,
         volume_vendu
  FROM mm_g)
"""

MONTHLY_MARGINS = f"WITH {MONTHLY_MARGINS_CTE} SELECT * FROM monthly_margins"

BALANCE_SHEET_YOY = f"""
WITH s AS ({CLEAN_BALANCE_SHEETS})
SELECT c.bilan_id, c.annee_fiscale, c.type_bilan, c.poste_comptable, c.libelle, c.montant,
       p.montant AS montant_n_moins_1,
       {_half_up_div('(' + _scaled('c.montant', 2) + ' - ' + _scaled('p.montant', 2) + ') * 100',
                     'abs(' + _scaled('p.montant', 2) + ')', 2)}::DECIMAL(20,2) AS variation_pct,
       c.devise, c.date_cloture
FROM s c LEFT JOIN s p
  ON p.poste_comptable = c.poste_comptable AND p.type_bilan = c.type_bilan AND p.annee_fiscale = c.annee_fiscale - 1
"""

MOVING_AVERAGE_FORECAST_CTE = f"""
clean_transactions_f AS ({CLEAN_TRANSACTIONS}),
m AS (
  SELECT year(date_transaction)::INTEGER AS annee_cible, month(date_transaction)::INTEGER AS mois_cible,
         sum(montant_ht) AS ca_reel
  FROM clean_transactions_f WHERE type_transaction = 'facture' GROUP BY 1, 2),
w AS (
  SELECT *, sum({_scaled('ca_reel', 2)}) OVER o AS s3, count(ca_reel) OVER o AS n3
  FROM m WINDOW o AS (ORDER BY annee_cible NULLS FIRST, mois_cible NULLS FIRST ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
p AS (
  SELECT *, {_half_up_div('s3', 'n3 * 100', 2)}::DECIMAL(22,2) AS ca_prevu FROM w),
moving_average_forecast AS (
  SELECT DATE '2026-12-01' AS date_forecast, 3 AS horizon_mois, annee_cible, mois_cible, 'tous' AS categorie_produit,
         ca_prevu, ca_reel::DECIMAL(22,2) AS ca_reel,
         {_half_up_div('(' + _scaled('ca_reel', 2) + ' - ' + _scaled('ca_prevu', 2) + ') * 100',
                       _scaled('ca_prevu', 2), 2)}::DECIMAL(20,2) AS ecart_pct,
         (ca_prevu * 0.9)::DECIMAL(24,3) AS intervalle_confiance_bas,
         (ca_prevu * 1.1)::DECIMAL(24,3) AS intervalle_confiance_haut, 'moyenne_mobile_3m' AS modele_utilise
  FROM p)
"""

MOVING_AVERAGE_FORECAST = f"WITH {MOVING_AVERAGE_FORECAST_CTE} SELECT * FROM moving_average_forecast"

PRODUCTION_KPIS_CTE = f"""
clean_production AS ({CLEAN_PRODUCTION}),
clean_products_p AS ({CLEAN_PRODUCTS}),
pk_g AS (
  SELECT year(d)::INTEGER AS annee, month(d)::INTEGER AS mois, weekofyear(d)::INTEGER AS semaine, ligne_production,
         produit_id, min(d) AS date_production, count(*) AS nb_ordres, sum(quantite_prevue) AS quantite_prevue_total,
         sum(quantite_produite) AS quantite_produite_total,
         {_half_up_div('sum(' + _scaled('taux_rendement', 2) + ')', 'count(taux_rendement) * 100', 2)}
           ::DECIMAL(16,2) AS taux_rendement_moyen,
         sum(duree_heures)::DECIMAL(22,2) AS duree_totale_heures,
         count(*) FILTER (WHERE statut = 'annule') AS nb_incidents
  FROM (SELECT *, date_debut::DATE AS d FROM clean_production) GROUP BY 1, 2, 3, 4, 5),
production_kpis AS (
  SELECT pk_g.*, p.categorie AS categorie_produit FROM pk_g LEFT JOIN clean_products_p p ON p.produit_id = pk_g.produit_id)
"""

PRODUCTION_KPIS = f"WITH {PRODUCTION_KPIS_CTE} SELECT * FROM production_kpis"

SUPPLY_KPIS_CTE = f"""
clean_supply AS ({CLEAN_SUPPLY}),
clean_products_s AS ({CLEAN_PRODUCTS}),
sk_g AS (
  SELECT date_trunc('month', date_commande)::DATE AS date_periode, fournisseur_id, produit_id,
         count(*) AS nb_commandes, sum(quantite) AS quantite_totale,
         sum(CASE WHEN quantite IS NOT NULL AND prix_unitaire IS NOT NULL THEN quantite * prix_unitaire END)
           ::DECIMAL(32,2) AS montant_total,
         {_half_up_div('sum(abs(retard_jours))', 'count(retard_jours)', 1)}::DECIMAL(16,1) AS delai_moyen_jours,
         {_half_up_div('count(*) FILTER (WHERE retard_jours > 0) * 100', 'count(*)', 2)}::DECIMAL(10,2)
           AS taux_retard_pct,
         {_half_up_div("count(*) FILTER (WHERE statut = 'livre') * 100", 'count(*)', 2)}::DECIMAL(10,2)
           AS taux_conformite_pct
  FROM clean_supply GROUP BY 1, 2, 3),
supply_kpis AS (
  SELECT date_periode, year(date_periode)::INTEGER AS annee, month(date_periode)::INTEGER AS mois, sk_g.fournisseur_id,
         sk_g.produit_id, p.categorie AS categorie_produit, nb_commandes, quantite_totale, montant_total,
         delai_moyen_jours, taux_retard_pct, taux_conformite_pct
  FROM sk_g LEFT JOIN clean_products_s p ON p.produit_id = sk_g.produit_id)
"""

SUPPLY_KPIS = f"WITH {SUPPLY_KPIS_CTE} SELECT * FROM supply_kpis"

SANITARY_KPIS_CTE = f"""
clean_sanitary AS ({CLEAN_SANITARY}),
qk_g AS (
  SELECT date_trunc('month', date_controle)::DATE AS date_periode, ligne_production, type_controle,
         count(*) AS nb_controles, count(*) FILTER (WHERE resultat = 'conforme') AS nb_conformes,
         count(*) FILTER (WHERE resultat = 'non_conforme') AS nb_non_conformes,
         count(*) FILTER (WHERE resultat = 'alerte') AS nb_alertes,
         {_half_up_div('sum(' + _scaled('mesure_valeur', 4) + ')', 'count(mesure_valeur) * 10000', 4)}::DECIMAL(14,4)
           AS valeur_moyenne,
         min(mesure_valeur) AS valeur_min, max(mesure_valeur) AS valeur_max
  FROM clean_sanitary GROUP BY 1, 2, 3),
sanitary_kpis AS (
  SELECT date_periode, year(date_periode)::INTEGER AS annee, month(date_periode)::INTEGER AS mois, ligne_production,
         type_controle, nb_controles, nb_conformes, nb_non_conformes, nb_alertes,
         {_half_up_div('nb_conformes * 100', 'nb_controles', 2)}::DECIMAL(10,2) AS taux_conformite_pct,
         valeur_moyenne, valeur_min, valeur_max
  FROM qk_g)
"""

SANITARY_KPIS = f"WITH {SANITARY_KPIS_CTE} SELECT * FROM sanitary_kpis"

SALES_FACT_CTE = f"""
{CLIENT_DIMENSION_CTE},
{PRODUCT_DIMENSION_CTE},
clean_order_lines AS ({CLEAN_ORDER_LINES}),
sf_j AS (
  SELECT o.commande_id, o.client_id, o.date_commande, o.canal_vente, o.commercial_id, l.produit_id, l.quantite,
         l.montant_ligne_ht, l.remise_ligne_pct
  FROM clean_orders o JOIN clean_order_lines l ON l.commande_id = o.commande_id),
sf_jj AS (
  SELECT sf_j.*, c.type_client, p.categorie AS categorie_produit
  FROM sf_j LEFT JOIN client_dimension c ON c.client_id = sf_j.client_id
         LEFT JOIN product_dimension p ON p.produit_id = sf_j.produit_id),
sf_g AS (
  SELECT date_trunc('month', date_commande)::DATE AS date_vente, client_id, type_client, produit_id,
         categorie_produit, canal_vente, commercial_id, count(DISTINCT commande_id) AS nb_commandes,
         sum(quantite) AS quantite_totale, sum(montant_ligne_ht) AS ca_brut_ht,
         sum(montant_ligne_ht * remise_ligne_pct * 0.01) AS remise_totale
  FROM sf_jj GROUP BY 1, 2, 3, 4, 5, 6, 7),
sales_fact AS (
  SELECT date_vente, year(date_vente)::INTEGER AS annee, month(date_vente)::INTEGER AS mois,
         quarter(date_vente)::INTEGER AS trimestre, client_id, type_client, produit_id, categorie_produit, canal_vente,
         commercial_id, nb_commandes, quantite_totale, ca_brut_ht::DECIMAL(22,2) AS ca_brut_ht,
         remise_totale::DECIMAL(32,6) AS remise_totale, (ca_brut_ht - remise_totale)::DECIMAL(33,6) AS ca_net_ht,
         {_half_up_div(_scaled('ca_brut_ht - remise_totale', 6), 'nb_commandes * 1000000', 2)}::DECIMAL(33,2)
           AS panier_moyen
  FROM sf_g)
"""

SALES_FACT = f"WITH {SALES_FACT_CTE} SELECT * FROM sales_fact"

KEY_ACCOUNTS = f"""
WITH {CLIENT_DIMENSION_CTE},
g AS (
  SELECT a.client_id, a.raison_sociale, date_trunc('month', o.date_commande)::DATE AS date_periode,
         sum(o.montant_apres_remise) AS ca, count(*) AS nb_commandes
  FROM client_dimension a JOIN clean_orders o ON o.client_id = a.client_id
  WHERE a.categorie_abc = 'A' GROUP BY 1, 2, 3)
SELECT client_id, raison_sociale, date_periode, year(date_periode)::INTEGER AS annee,
       month(date_periode)::INTEGER AS mois, ca::DECIMAL(22,2) AS ca_mensuel_ht,
       sum(ca) OVER (PARTITION BY client_id, raison_sociale, year(date_periode) ORDER BY month(date_periode) NULLS FIRST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(32,2) AS ca_cumul_annee,
       (ca * 1.1)::DECIMAL(24,3) AS objectif_mensuel,
       {_half_up_div(_scaled('ca', 2) + ' * 1000', _scaled('ca * 1.1', 3), 2)}::DECIMAL(10,2)
         AS atteinte_objectif_pct,
       nb_commandes, NULL::VARCHAR AS top_produit
FROM g
"""

SENSOR_ROLLUP = f"""
WITH r AS ({CLEAN_READINGS})
SELECT time_bucket(INTERVAL 5 MINUTE, timestamp_capteur) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, timestamp_capteur) + INTERVAL 5 MINUTE AS window_end,
       capteur_id, type_mesure, ligne_production, zone,
       {_half_up_div('sum(' + _scaled('valeur::VARCHAR::DECIMAL(38,10)', 10) + ')', 'count(valeur) * 10000000000', 4)}::DOUBLE
         AS valeur_moyenne,
       round(min(valeur)::VARCHAR::DECIMAL(38,12), 4)::DOUBLE AS valeur_min, round(max(valeur)::VARCHAR::DECIMAL(38,12), 4)::DOUBLE AS valeur_max,
       round(stddev_samp(valeur)::VARCHAR::DECIMAL(38,12), 4)::DOUBLE AS ecart_type, count(*) AS nb_mesures,
       {_half_up_div('sum(' + _scaled('qualite_signal::VARCHAR::DECIMAL(38,10)', 10) + ')', 'count(qualite_signal) * 10000000000', 2)}::DOUBLE
         AS qualite_signal_moy, bool_or(is_anomalie) AS has_anomalie
FROM r GROUP BY 1, 2, 3, 4, 5, 6
"""

TOP_CLIENTS = f"""
WITH {SALES_FACT_CTE},
names AS (SELECT DISTINCT client_id, raison_sociale FROM client_dimension WHERE raison_sociale IS NOT NULL),
per_name AS (
  SELECT n.raison_sociale, sum(s.ca_net_ht) AS ca_net_ht
  FROM sales_fact s JOIN names n ON n.client_id = s.client_id GROUP BY 1)
SELECT row_number() OVER (ORDER BY ca_net_ht DESC NULLS LAST, raison_sociale)::INTEGER AS rang, raison_sociale,
       ca_net_ht::DECIMAL(38,6) AS ca_net_ht
FROM per_name ORDER BY ca_net_ht DESC NULLS LAST, raison_sociale LIMIT 20
"""

MONTHLY_REVENUE_SERIES = f"""
WITH {SALES_FACT_CTE}
SELECT make_date(annee, mois, 1) AS ds, annee, mois, sum(ca_net_ht)::DECIMAL(38,6) AS ca_net_ht
FROM sales_fact GROUP BY annee, mois
"""

CROSS_DOMAIN_REVENUE = f"""
WITH {MONTHLY_MARGINS_CTE}, {SALES_FACT_CTE}
SELECT 'finance' AS domaine, annee, mois, sum(chiffre_affaires_ht)::DECIMAL(38,6) AS montant
FROM monthly_margins GROUP BY annee, mois
UNION ALL
SELECT 'sales', annee, mois, sum(ca_net_ht)::DECIMAL(38,6) FROM sales_fact GROUP BY annee, mois
"""

TOP10_CLIENT_SALES = f"""
WITH {SALES_FACT_CTE},
t10_client AS (SELECT annee, client_id, sum(ca_net_ht) AS rev FROM sales_fact GROUP BY 1, 2),
t10_rank AS (SELECT *, rank() OVER (PARTITION BY annee ORDER BY rev DESC NULLS LAST) AS rk FROM t10_client)
SELECT annee, sum(rev)::DECIMAL(38,6) AS ca_top10 FROM t10_rank WHERE rk <= 10 GROUP BY annee
"""

SALES_MEASURES = f"""
WITH {SALES_FACT_CTE},
g AS (
  SELECT annee, mois, sum(ca_net_ht) AS ca, sum(nb_commandes) AS n, sum(quantite_totale) AS v,
         count(DISTINCT client_id) + max(CASE WHEN client_id IS NULL THEN 1 ELSE 0 END) AS k
  FROM sales_fact GROUP BY 1, 2)
SELECT annee, mois, ca::DECIMAL(38,6) AS ca_net_ht, n::BIGINT AS nb_commandes, v::BIGINT AS volume_total,
       CASE WHEN n = 0 OR n IS NULL THEN 0.0 ELSE ca::DOUBLE / n END AS panier_moyen, k::BIGINT AS nb_clients_actifs,
       CASE WHEN k = 0 OR k IS NULL THEN 0.0 ELSE ca::DOUBLE / k END AS ca_par_client
FROM g
"""

FINANCE_MEASURES = f"""
WITH {MONTHLY_MARGINS_CTE},
g AS (SELECT annee, mois, sum(chiffre_affaires_ht) AS ca, sum(cout_revient) AS cout FROM monthly_margins GROUP BY 1, 2)
SELECT annee, mois, ca::DECIMAL(38,2) AS ca_total_ht, (ca - cout)::DECIMAL(38,4) AS marge_brute,
       CASE WHEN ca = 0 OR ca IS NULL THEN 0.0 ELSE (ca - cout)::DOUBLE / ca::DOUBLE END AS marge_brute_ratio,
       ((ca - cout) * 0.85)::DECIMAL(38,6) AS marge_nette,
       CASE WHEN ca = 0 OR ca IS NULL THEN 0.0 ELSE ((ca - cout) * 0.85)::DOUBLE / ca::DOUBLE END AS marge_nette_ratio
FROM g
"""

PRIOR_YEAR_REVENUE = f"""
WITH {MONTHLY_MARGINS_CTE},
cur AS (SELECT annee, mois, sum(chiffre_affaires_ht) AS ca FROM monthly_margins GROUP BY 1, 2),
prev AS (SELECT annee + 1 AS annee, mois, sum(chiffre_affaires_ht) AS ca FROM monthly_margins GROUP BY 1, 2)
SELECT c.annee, c.mois, c.ca::DECIMAL(38,2) AS ca_total_ht, p.ca::DECIMAL(38,2) AS ca_annee_precedente,
       CASE WHEN p.ca = 0 OR p.ca IS NULL THEN 0.0 ELSE (coalesce(c.ca, 0) - p.ca)::DOUBLE / p.ca::DOUBLE END
         AS croissance_ca
FROM cur c LEFT JOIN prev p ON p.annee = c.annee AND p.mois = c.mois
"""

OPERATIONS_MEASURES = f"""
WITH {PRODUCTION_KPIS_CTE}, {SUPPLY_KPIS_CTE}, {SANITARY_KPIS_CTE},
p AS (SELECT annee, mois, avg(taux_rendement_moyen::DOUBLE) AS taux_rendement_moyen, sum(nb_incidents) AS nb_incidents,
             sum(nb_ordres) AS nb_ordres, sum(quantite_produite_total) AS quantite_produite
      FROM production_kpis GROUP BY 1, 2),
s AS (SELECT annee, mois, avg(delai_moyen_jours::DOUBLE) AS delai_moyen_livraison,
             avg(taux_retard_pct::DOUBLE) AS taux_retard FROM supply_kpis GROUP BY 1, 2),
q AS (SELECT annee, mois, avg(taux_conformite_pct::DOUBLE) AS taux_conformite_sanitaire,
             sum(nb_non_conformes) AS nb_non_conformes, sum(nb_alertes) AS nb_alertes FROM sanitary_kpis GROUP BY 1, 2),
k AS (SELECT annee, mois FROM p UNION SELECT annee, mois FROM s UNION SELECT annee, mois FROM q)
SELECT k.annee, k.mois, p.taux_rendement_moyen, p.nb_incidents::BIGINT AS nb_incidents, p.nb_ordres::BIGINT AS nb_ordres,
       p.quantite_produite::BIGINT AS quantite_produite,
       CASE WHEN p.annee IS NULL AND p.mois IS NULL AND p.nb_ordres IS NULL THEN NULL
            WHEN p.nb_ordres = 0 OR p.nb_ordres IS NULL THEN 0.0 ELSE p.nb_incidents::DOUBLE / p.nb_ordres END
         AS taux_incidents,
       s.delai_moyen_livraison, s.taux_retard, q.taux_conformite_sanitaire,
       q.nb_non_conformes::BIGINT AS nb_non_conformes, q.nb_alertes::BIGINT AS nb_alertes
FROM k LEFT JOIN p ON p.annee IS NOT DISTINCT FROM k.annee AND p.mois IS NOT DISTINCT FROM k.mois
       LEFT JOIN s ON s.annee IS NOT DISTINCT FROM k.annee AND s.mois IS NOT DISTINCT FROM k.mois
       LEFT JOIN q ON q.annee IS NOT DISTINCT FROM k.annee AND q.mois IS NOT DISTINCT FROM k.mois
"""

IQR_ANOMALIES_CTE = f"""
iqr_readings AS ({CLEAN_READINGS}),
iqr_ranked AS (
  SELECT capteur_id, type_mesure, valeur,
         row_number() OVER (PARTITION BY capteur_id, type_mesure ORDER BY valeur) AS pos,
         count(*) OVER (PARTITION BY capteur_id, type_mesure) AS n
  FROM iqr_readings),
iqr_q AS (
  SELECT capteur_id, type_mesure,
         max(CASE WHEN pos = ceil(0.25 * n) THEN valeur END) AS q1,
         max(CASE WHEN pos = ceil(0.75 * n) THEN valeur END) AS q3
  FROM iqr_ranked GROUP BY 1, 2),
iqr_anomalies AS (
  SELECT r.event_id, r.capteur_id, r.type_mesure, r.timestamp_capteur AS timestamp_detection,
         r.valeur AS valeur_anomalie, (q.q1 + q.q3) / 2 AS valeur_attendue,
         CASE WHEN (q.q1 + q.q3) / 2 <> 0
              THEN round((abs(r.valeur - (q.q1 + q.q3) / 2) / ((q.q1 + q.q3) / 2) * 100)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE
         END AS ecart_pct,
         r.ligne_production, r.zone
  FROM iqr_readings r JOIN iqr_q q
    ON q.capteur_id IS NOT DISTINCT FROM r.capteur_id AND q.type_mesure IS NOT DISTINCT FROM r.type_mesure
  WHERE r.valeur < q.q1 - 1.5 * (q.q3 - q.q1) OR r.valeur > q.q3 + 1.5 * (q.q3 - q.q1))
"""

IQR_ANOMALIES = f"""
WITH {IQR_ANOMALIES_CTE}
SELECT event_id, capteur_id, type_mesure, timestamp_detection, valeur_anomalie, valeur_attendue, ecart_pct,
       CASE WHEN ecart_pct > 50 THEN 'critical' WHEN ecart_pct > 20 THEN 'warning' ELSE 'info' END AS severite,
       ligne_production, zone, 'iqr_1.5' AS modele_detection, FALSE AS is_confirmee
FROM iqr_anomalies
"""

BUILD_ALERTS = f"""
WITH {IQR_ANOMALIES_CTE}
SELECT 'ALT-' || coalesce(capteur_id, '') || '-' || strftime(timestamp_detection, '%Y%m%d%H%M%S') AS alert_id,
       capteur_id,
       coalesce(CASE WHEN ecart_pct > 50 THEN 'critical' WHEN ecart_pct > 20 THEN 'warning' ELSE 'info' END, 'info')
         AS severite,
       strftime(timestamp_detection, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(timestamp_detection) % 1000000 <> 0
                 THEN '.' || lpad((microsecond(timestamp_detection) % 1000000)::VARCHAR, 6, '0') ELSE '' END
         || '+00:00' AS horodatage,
       'notification_envoyee' AS action
FROM iqr_anomalies
"""

FORECAST_GAP = f"""
WITH {MONTHLY_MARGINS_CTE}, {MOVING_AVERAGE_FORECAST_CTE},
a AS (SELECT annee, mois, sum(chiffre_affaires_ht) AS ca FROM monthly_margins GROUP BY 1, 2),
f AS (SELECT annee_cible AS annee, mois_cible AS mois, sum(ca_prevu) AS fc FROM moving_average_forecast GROUP BY 1, 2)
SELECT coalesce(a.annee, f.annee) AS annee, coalesce(a.mois, f.mois) AS mois, a.ca::DECIMAL(38,2) AS ca_total_ht,
       f.fc::DECIMAL(38,2) AS forecast_ca,
       CASE WHEN f.fc = 0 OR f.fc IS NULL THEN 0.0 ELSE (coalesce(a.ca, 0) - f.fc)::DOUBLE / f.fc::DOUBLE END
         AS ecart_forecast
FROM a FULL JOIN f ON a.annee IS NOT DISTINCT FROM f.annee AND a.mois IS NOT DISTINCT FROM f.mois
"""

KEY_ACCOUNT_SHARE = f"""
WITH {SALES_FACT_CTE},
classes AS (SELECT DISTINCT client_id, categorie_abc FROM client_dimension),
f AS (SELECT s.annee, s.ca_net_ht, c.categorie_abc FROM sales_fact s LEFT JOIN classes c ON c.client_id = s.client_id),
den AS (SELECT annee, categorie_abc, sum(ca_net_ht) AS d FROM f GROUP BY 1, 2),
num AS (SELECT annee, sum(ca_net_ht) AS n FROM f WHERE categorie_abc = 'A' GROUP BY 1)
SELECT den.annee, den.categorie_abc,
       CASE WHEN d = 0 OR d IS NULL THEN 0.0 ELSE n::DOUBLE / d::DOUBLE END AS part_grands_comptes
FROM den LEFT JOIN num ON num.annee IS NOT DISTINCT FROM den.annee
"""

SENSOR_FEATURE_WINDOWS = f"""
WITH r AS ({CLEAN_READINGS})
SELECT capteur_id, ligne_production, zone, time_bucket(INTERVAL 5 MINUTE, timestamp_capteur) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, timestamp_capteur) + INTERVAL 5 MINUTE AS window_end,
       avg(valeur) FILTER (WHERE type_mesure = 'temperature') AS temperature_avg,
       stddev_samp(valeur) FILTER (WHERE type_mesure = 'temperature') AS temperature_std,
       avg(valeur) FILTER (WHERE type_mesure = 'pression') AS pression_avg,
       stddev_samp(valeur) FILTER (WHERE type_mesure = 'pression') AS pression_std,
       avg(valeur) FILTER (WHERE type_mesure = 'humidite') AS humidite_avg,
       stddev_samp(valeur) FILTER (WHERE type_mesure = 'humidite') AS humidite_std
FROM r GROUP BY 1, 2, 3, 4, 5
"""

CLIENT_DIMENSION_COLD_START = f"""
WITH c AS ({CLEAN_CLIENTS})
SELECT client_id, raison_sociale, type_client, ville, pays, NULL::DATE AS date_premier_achat,
       NULL::DATE AS date_dernier_achat, 0::BIGINT AS nb_commandes_total, 0::DECIMAL(15,2) AS ca_cumule_ht,
       0::DECIMAL(15,2) AS ca_12_mois, 0::DECIMAL(10,2) AS panier_moyen, 'C' AS categorie_abc,
       0::DECIMAL(5,2) AS score_fidelite
FROM c
"""

LIST_CLIENTS = CLIENT_DIMENSION

GET_CLIENT = f"WITH {CLIENT_DIMENSION_CTE} SELECT * FROM client_dimension WHERE client_id = 1"

LIST_ORDERS = CLEAN_ORDERS

EXPORT_CLIENT_DOCUMENTS = f"""
WITH {CLIENT_DIMENSION_CTE}
SELECT 'client-' || printf('%03d', client_id) AS id,
       client_id, raison_sociale, type_client, categorie_abc, ca_cumule_ht
FROM client_dimension
"""

LIST_ANOMALIES = IQR_ANOMALIES

RECENT_MEASURES = f"""
SELECT * FROM ({SENSOR_ROLLUP}) WHERE window_start > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 MINUTE
"""

REPORT_BALANCE_MATRIX = f"""
WITH y AS ({BALANCE_SHEET_YOY})
SELECT type_bilan, poste_comptable, annee_fiscale, sum(montant)::DECIMAL(38,2) AS montant,
       avg(variation_pct::DOUBLE) AS variation_pct
FROM y GROUP BY 1, 2, 3
"""

FINANCE_KPIS = f"""
WITH {MONTHLY_MARGINS_CTE}, {MOVING_AVERAGE_FORECAST_CTE},
t AS (SELECT sum(chiffre_affaires_ht) AS ca, sum(cout_revient) AS cout FROM monthly_margins),
f AS (SELECT sum(ca_prevu) AS fc FROM moving_average_forecast)
SELECT ca::DECIMAL(38,2) AS ca_total_ht, (ca - cout)::DECIMAL(38,4) AS marge_brute,
       CASE WHEN ca = 0 OR ca IS NULL THEN 0.0 ELSE (ca - cout)::DOUBLE / ca::DOUBLE END AS marge_brute_ratio,
       ((ca - cout) * 0.85)::DECIMAL(38,6) AS marge_nette,
       CASE WHEN ca = 0 OR ca IS NULL THEN 0.0 ELSE ((ca - cout) * 0.85)::DOUBLE / ca::DOUBLE END AS marge_nette_ratio,
       ca::DECIMAL(38,2) AS ca_annee_precedente, CASE WHEN ca = 0 OR ca IS NULL THEN 0.0 ELSE 0.0 END AS croissance_ca,
       fc::DECIMAL(38,2) AS forecast_ca,
       CASE WHEN fc = 0 OR fc IS NULL THEN 0.0 ELSE (coalesce(ca, 0) - fc)::DOUBLE / fc::DOUBLE END AS ecart_forecast
FROM t, f
"""

REPORT_SALES_OVERVIEW = f"""
WITH {SALES_FACT_CTE},
cards AS (
  SELECT sum(ca_net_ht) AS ca, sum(nb_commandes) AS n,
         count(DISTINCT client_id) + max(CASE WHEN client_id IS NULL THEN 1 ELSE 0 END) AS k FROM sales_fact),
by_month AS (SELECT annee, mois, sum(ca_net_ht) AS ca FROM sales_fact GROUP BY 1, 2),
by_canal AS (SELECT canal_vente, sum(ca_net_ht) AS ca FROM sales_fact GROUP BY 1)
SELECT 'cartes' AS visual, NULL::VARCHAR AS axis, 'ca_net_ht' AS measure, ca::DOUBLE AS value FROM cards
UNION ALL SELECT 'cartes', NULL, 'nb_commandes', n::DOUBLE FROM cards
UNION ALL SELECT 'cartes', NULL, 'panier_moyen', CASE WHEN n = 0 OR n IS NULL THEN 0.0 ELSE ca::DOUBLE / n END FROM cards
UNION ALL SELECT 'cartes', NULL, 'nb_clients_actifs', k::DOUBLE FROM cards
UNION ALL SELECT 'ca_par_mois', CASE WHEN annee IS NOT NULL AND mois IS NOT NULL THEN printf('%04d-%02d', annee, mois) END,
                 'ca_net_ht', ca::DOUBLE FROM by_month
UNION ALL SELECT 'ca_par_canal', canal_vente, 'ca_net_ht', ca::DOUBLE FROM by_canal
"""

REPORT_SANITARY = f"""
WITH {SANITARY_KPIS_CTE},
cards AS (SELECT avg(taux_conformite_pct::DOUBLE) AS t, sum(nb_non_conformes) AS nc, sum(nb_alertes) AS na FROM sanitary_kpis),
by_line AS (SELECT ligne_production, avg(taux_conformite_pct::DOUBLE) AS t, sum(nb_controles) AS c
            FROM sanitary_kpis GROUP BY 1),
by_type AS (SELECT ligne_production, type_controle, avg(taux_conformite_pct::DOUBLE) AS t, sum(nb_controles) AS c
            FROM sanitary_kpis GROUP BY 1, 2)
SELECT 'cartes' AS visual, NULL::VARCHAR AS axis, 'taux_conformite_sanitaire' AS measure, t AS value FROM cards
UNION ALL SELECT 'cartes', NULL, 'objectif', 98.0 FROM cards
UNION ALL SELECT 'cartes', NULL, 'nb_non_conformes', nc::DOUBLE FROM cards
UNION ALL SELECT 'cartes', NULL, 'nb_alertes', na::DOUBLE FROM cards
UNION ALL SELECT 'par_ligne', ligne_production, 'taux_conformite_sanitaire', t FROM by_line
UNION ALL SELECT 'par_ligne', ligne_production, 'nb_controles', c::DOUBLE FROM by_line
UNION ALL SELECT 'par_ligne_type', coalesce(ligne_production, '') || ' / ' || coalesce(type_controle, ''),
                 'taux_conformite_sanitaire', t FROM by_type
UNION ALL SELECT 'par_ligne_type', coalesce(ligne_production, '') || ' / ' || coalesce(type_controle, ''),
                 'nb_controles', c::DOUBLE FROM by_type
"""


def _month_axis(annee: str = "annee", mois: str = "mois") -> str:
    return f"CASE WHEN {annee} IS NOT NULL AND {mois} IS NOT NULL THEN printf('%04d-%02d', {annee}, {mois}) END"


REPORT_PRODUCTION = f"""
WITH {PRODUCTION_KPIS_CTE},
cards AS (SELECT avg(taux_rendement_moyen::DOUBLE) AS t, sum(nb_incidents) AS i FROM production_kpis),
by_date AS (SELECT date_production, avg(taux_rendement_moyen::DOUBLE) AS t FROM production_kpis GROUP BY 1),
by_line AS (SELECT ligne_production, sum(quantite_produite_total) AS q, sum(nb_incidents) AS i
            FROM production_kpis GROUP BY 1)
SELECT 'cartes' AS visual, NULL::VARCHAR AS axis, 'taux_rendement_moyen' AS measure, t AS value FROM cards
UNION ALL SELECT 'cartes', NULL, 'nb_incidents', i::DOUBLE FROM cards
UNION ALL SELECT 'rendement_par_date', strftime(date_production, '%Y-%m-%d'), 'taux_rendement_moyen', t FROM by_date
UNION ALL SELECT 'par_ligne', ligne_production, 'quantite_produite', q::DOUBLE FROM by_line
UNION ALL SELECT 'par_ligne', ligne_production, 'nb_incidents', i::DOUBLE FROM by_line
"""

REPORT_SUPPLY = f"""
WITH {SUPPLY_KPIS_CTE},
cards AS (SELECT avg(delai_moyen_jours::DOUBLE) AS d, avg(taux_retard_pct::DOUBLE) AS r FROM supply_kpis),
by_sup AS (SELECT fournisseur_id, avg(taux_retard_pct::DOUBLE) AS r FROM supply_kpis GROUP BY 1)
SELECT 'cartes' AS visual, NULL::VARCHAR AS axis, 'delai_moyen_livraison' AS measure, d AS value FROM cards
UNION ALL SELECT 'cartes', NULL, 'taux_retard', r FROM cards
UNION ALL SELECT 'retard_par_fournisseur', fournisseur_id::VARCHAR, 'taux_retard', r FROM by_sup
"""

REPORT_CLIENT_ANALYSIS = f"""
WITH {SALES_FACT_CTE},
names AS (SELECT DISTINCT client_id, raison_sociale FROM client_dimension WHERE raison_sociale IS NOT NULL),
per_name AS (SELECT n.raison_sociale, sum(s.ca_net_ht) AS ca FROM sales_fact s JOIN names n ON n.client_id = s.client_id
             GROUP BY 1),
top AS (SELECT * FROM per_name ORDER BY ca DESC NULLS LAST, raison_sociale LIMIT 20),
classes AS (SELECT DISTINCT client_id, categorie_abc FROM client_dimension),
by_class AS (
  SELECT c.categorie_abc, count(DISTINCT s.client_id) + max(CASE WHEN s.client_id IS NULL THEN 1 ELSE 0 END) AS k
  FROM sales_fact s LEFT JOIN classes c ON c.client_id = s.client_id GROUP BY 1)
SELECT 'top_clients' AS visual, raison_sociale AS axis, 'ca_net_ht' AS measure, ca::DOUBLE AS value FROM top
UNION ALL SELECT 'clients_par_classe', categorie_abc, 'nb_clients_actifs', k::DOUBLE FROM by_class
"""

REPORT_KEY_ACCOUNTS = f"""
WITH {SALES_FACT_CTE},
classes AS (SELECT DISTINCT client_id, categorie_abc FROM client_dimension),
part AS (
  SELECT sum(CASE WHEN c.categorie_abc = 'A' THEN s.ca_net_ht END) AS a, sum(s.ca_net_ht) AS t
  FROM sales_fact s LEFT JOIN classes c ON c.client_id = s.client_id),
ka_g AS (
  SELECT a.client_id, a.raison_sociale, date_trunc('month', o.date_commande)::DATE AS date_periode,
         sum(o.montant_apres_remise) AS ca
  FROM client_dimension a JOIN clean_orders o ON o.client_id = a.client_id
  WHERE a.categorie_abc = 'A' GROUP BY 1, 2, 3),
ka AS (
  SELECT raison_sociale, year(date_periode) AS annee, month(date_periode) AS mois, ca::DECIMAL(22,2) AS ca,
         sum(ca) OVER (PARTITION BY client_id, raison_sociale, year(date_periode) ORDER BY month(date_periode)
                       NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(32,2) AS ytd,
         (ca * 1.1)::DECIMAL(24,3) AS target,
         {_half_up_div(_scaled('ca', 2) + ' * 1000', _scaled('ca * 1.1', 3), 2)}::DECIMAL(10,2) AS att
  FROM ka_g),
by_month AS (SELECT annee, mois, sum(ca) AS ca, sum(target) AS target FROM ka GROUP BY 1, 2),
suivi AS (SELECT raison_sociale, annee, mois, sum(ca) AS ca, sum(ytd) AS ytd, sum(att) AS att FROM ka GROUP BY 1, 2, 3)
SELECT 'part' AS visual, NULL::VARCHAR AS axis, 'part_grands_comptes' AS measure,
       CASE WHEN t = 0 OR t IS NULL THEN 0.0 ELSE a::DOUBLE / t::DOUBLE END AS value FROM part
UNION ALL SELECT 'objectif_par_mois', {_month_axis()}, 'ca_mensuel_ht', ca::DOUBLE FROM by_month
UNION ALL SELECT 'objectif_par_mois', {_month_axis()}, 'objectif_mensuel', target::DOUBLE FROM by_month
UNION ALL SELECT 'suivi', coalesce(raison_sociale, '') || ' / ' || coalesce({_month_axis()}, ''), 'ca_mensuel_ht',
                 ca::DOUBLE FROM suivi
UNION ALL SELECT 'suivi', coalesce(raison_sociale, '') || ' / ' || coalesce({_month_axis()}, ''), 'ca_cumul_annee',
                 ytd::DOUBLE FROM suivi
UNION ALL SELECT 'suivi', coalesce(raison_sociale, '') || ' / ' || coalesce({_month_axis()}, ''),
                 'atteinte_objectif_pct', att::DOUBLE FROM suivi
"""

REPORT_FINANCE_OVERVIEW = f"""
WITH {MONTHLY_MARGINS_CTE}, {MOVING_AVERAGE_FORECAST_CTE},
t AS (SELECT sum(chiffre_affaires_ht) AS ca, sum(cout_revient) AS cout FROM monthly_margins),
a AS (SELECT annee, mois, sum(chiffre_affaires_ht) AS ca FROM monthly_margins GROUP BY 1, 2),
f AS (SELECT annee_cible AS annee, mois_cible AS mois, sum(ca_prevu) AS fc FROM moving_average_forecast GROUP BY 1, 2),
gap AS (SELECT coalesce(a.annee, f.annee) AS annee, coalesce(a.mois, f.mois) AS mois, a.ca, f.fc
        FROM a FULL JOIN f ON a.annee IS NOT DISTINCT FROM f.annee AND a.mois IS NOT DISTINCT FROM f.mois),
cat AS (SELECT categorie_produit, sum(chiffre_affaires_ht) - sum(cout_revient) AS mb FROM monthly_margins GROUP BY 1)
SELECT 'cartes' AS visual, NULL::VARCHAR AS axis, 'ca_total_ht' AS measure, ca::DOUBLE AS value FROM t
UNION ALL SELECT 'cartes', NULL, 'marge_brute_ratio', CASE WHEN ca = 0 OR ca IS NULL THEN 0.0
                                                          ELSE (ca - cout)::DOUBLE / ca::DOUBLE END FROM t
UNION ALL SELECT 'cartes', NULL, 'croissance_ca', CASE WHEN ca = 0 OR ca IS NULL THEN 0.0
                                                      ELSE (ca - ca)::DOUBLE / ca::DOUBLE END FROM t
UNION ALL SELECT 'ca_vs_forecast', {_month_axis()}, 'ca_total_ht', ca::DOUBLE FROM gap
UNION ALL SELECT 'ca_vs_forecast', {_month_axis()}, 'forecast_ca', fc::DOUBLE FROM gap
UNION ALL SELECT 'marge_par_categorie', categorie_produit, 'marge_brute', mb::DOUBLE FROM cat
"""

REPORT_MARGIN_DETAIL = f"""
WITH {MONTHLY_MARGINS_CTE}, {CLIENT_DIMENSION_CTE},
m AS (SELECT mm.*, c.type_client, c.raison_sociale FROM monthly_margins mm
      LEFT JOIN client_dimension c ON c.client_id = mm.client_id),
by_type AS (SELECT type_client, sum(chiffre_affaires_ht) AS ca, sum(cout_revient) AS cout FROM m GROUP BY 1),
by_client AS (SELECT type_client, raison_sociale, sum(chiffre_affaires_ht) AS ca, sum(cout_revient) AS cout
              FROM m GROUP BY 1, 2),
wf AS (SELECT mois, sum(chiffre_affaires_ht) - sum(cout_revient) AS mb FROM m GROUP BY 1),
wfc AS (SELECT mois, mb, sum(mb) OVER (ORDER BY mois NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          AS cum FROM wf)
SELECT 'par_type' AS visual, type_client AS axis, 'ca_total_ht' AS measure, ca::DOUBLE AS value FROM by_type
UNION ALL SELECT 'par_type', type_client, 'marge_brute_ratio',
                 CASE WHEN ca = 0 OR ca IS NULL THEN 0.0 ELSE (ca - cout)::DOUBLE / ca::DOUBLE END FROM by_type
UNION ALL SELECT 'par_client', coalesce(type_client, '') || ' / ' || coalesce(raison_sociale, ''), 'ca_total_ht',
                 ca::DOUBLE FROM by_client
UNION ALL SELECT 'par_client', coalesce(type_client, '') || ' / ' || coalesce(raison_sociale, ''), 'marge_brute_ratio',
                 CASE WHEN ca = 0 OR ca IS NULL THEN 0.0 ELSE (ca - cout)::DOUBLE / ca::DOUBLE END FROM by_client
UNION ALL SELECT 'cascade', mois::VARCHAR, 'marge_brute', mb::DOUBLE FROM wfc
UNION ALL SELECT 'cascade', mois::VARCHAR, 'marge_brute_cumulee', cum::DOUBLE FROM wfc
"""
