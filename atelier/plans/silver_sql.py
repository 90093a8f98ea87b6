"""The silver tables written as DuckDB SQL over the bronze tables.

An independent statement of each cleaner, used to check the Spark plans: the
same lenient parsing rules are spelled out with regular expressions and
``try_cast``, over the same newest-version selection.
"""

from __future__ import annotations

from atelier.operators.dedup import latest_version_sql
from atelier.sources.bronze import BRONZE_COLUMNS


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({c}) AS INTEGER) END"


def _long(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({c}) AS BIGINT) END"


def _dec(c: str, p: int, s: int) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *') "
        f"THEN try_cast(trim({c}) AS DECIMAL({p},{s})) END"
    )


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"


def _ts(c: str) -> str:
    return f"try_cast({c} AS TIMESTAMPTZ)::TIMESTAMP"


def _code(c: str) -> str:
    return f"lower(trim({c}, ' '))"


def _half_up_div(num: str, den: str, places: int) -> str:
    """Integer num / den rounded half up (away from zero) to ``places`` decimals, in exact integer
    arithmetic (DuckDB turns decimal division into DOUBLE); NULL when den is 0."""
    scale = 10**places
    unit = f"{1 / scale:.{places}f}" if places else "1"
    return (
        f"(CASE WHEN ({den}) <> 0 THEN (sign({num}) * sign({den}) * ((2 * abs({num}) * {scale} + abs({den})) "
        f"// (2 * abs({den}))))::DECIMAL(38,0) * {unit} END)"
    )


def _scaled(x: str, scale: int) -> str:
    """A decimal with ``scale`` places as an exact integer count of units of 10^-scale."""
    return f"(({x}) * {10**scale})::HUGEINT"


def _latest(table: str, key: str) -> str:
    return latest_version_sql(table, key, BRONZE_COLUMNS[table])


CLEAN_CLIENTS = f"""
SELECT * FROM (
  SELECT {_int('client_id')} AS client_id, trim(upper(raison_sociale), ' ') AS raison_sociale,
         {_code('type_client')} AS type_client, siret, adresse, lpad(code_postal, 5, '0') AS code_postal, ville,
         coalesce(pays, 'France') AS pays, telephone, {_code('email')} AS email, contact_principal,
         {_date('date_creation')} AS date_creation, TRUE AS is_active, _batch_id AS _source_batch_id
  FROM {_latest('raw_clients', 'client_id')})
WHERE client_id IS NOT NULL AND raison_sociale IS NOT NULL
"""

CLEAN_PRODUCTS = f"""
SELECT * FROM (
  SELECT {_int('produit_id')} AS produit_id, nom_produit, {_code('categorie')} AS categorie, sous_categorie, reference,
         {_dec('prix_catalogue_ht', 10, 2)} AS prix_catalogue_ht, unite_vente, {_dec('poids_kg', 8, 3)} AS poids_kg,
         {_int('fournisseur_id')} AS fournisseur_id,
         CASE WHEN lower(trim(actif, ' ')) IN ('t','true','y','yes','1') THEN TRUE
              WHEN lower(trim(actif, ' ')) IN ('f','false','n','no','0') THEN FALSE END AS is_active,
         _batch_id AS _source_batch_id
  FROM {_latest('raw_produits', 'produit_id')})
WHERE produit_id IS NOT NULL AND nom_produit IS NOT NULL
"""

CLEAN_TRANSACTIONS = f"""
SELECT * FROM (
  SELECT {_int('transaction_id')} AS transaction_id, {_date('date_transaction')} AS date_transaction,
         {_code('type_transaction')} AS type_transaction, {_int('client_id')} AS client_id,
         {_dec('montant_ht', 12, 2)} AS montant_ht, {_dec('montant_tva', 12, 2)} AS montant_tva,
         coalesce({_dec('montant_ttc', 12, 2)}, {_dec('montant_ht', 12, 2)} + coalesce({_dec('montant_tva', 12, 2)}, 0))
           ::DECIMAL(12,2) AS montant_ttc,
         coalesce(devise, 'EUR') AS devise, compte_comptable, centre_cout, description, statut,
         _batch_id AS _source_batch_id
  FROM {_latest('raw_erp_finance', 'transaction_id')})
WHERE transaction_id IS NOT NULL AND montant_ht IS NOT NULL
"""

CLEAN_BALANCE_SHEETS = f"""
SELECT * FROM (
  SELECT {_int('bilan_id')} AS bilan_id, {_int('annee_fiscale')} AS annee_fiscale, {_code('type_bilan')} AS type_bilan,
         poste_comptable, libelle, {_dec('montant', 15, 2)} AS montant, coalesce(devise, 'EUR') AS devise,
         {_date('date_cloture')} AS date_cloture, _batch_id AS _source_batch_id
  FROM {_latest('raw_erp_bilans', 'bilan_id')})
WHERE bilan_id IS NOT NULL AND montant IS NOT NULL
"""

CLEAN_PRODUCTION = f"""
SELECT ordre_fabrication_id, produit_id, ligne_production, quantite_prevue, quantite_produite, date_debut, date_fin,
       {_half_up_div('(epoch(date_fin)::BIGINT - epoch(date_debut)::BIGINT)::HUGEINT', '3600', 2)}::DECIMAL(12,2)
         AS duree_heures,
       statut, operateur,
       CASE WHEN quantite_prevue > 0
            THEN {_half_up_div('quantite_produite::HUGEINT * 100', 'quantite_prevue', 2)}::DECIMAL(12,2) END
         AS taux_rendement,
       _source_batch_id
FROM (
  SELECT {_int('ordre_fabrication_id')} AS ordre_fabrication_id, {_int('produit_id')} AS produit_id, ligne_production,
         {_int('quantite_prevue')} AS quantite_prevue, {_int('quantite_produite')} AS quantite_produite,
         {_ts('date_debut')} AS date_debut, {_ts('date_fin')} AS date_fin, {_code('statut')} AS statut, operateur,
         _batch_id AS _source_batch_id
  FROM {_latest('raw_erp_operations', 'ordre_fabrication_id')})
WHERE ordre_fabrication_id IS NOT NULL AND statut IS NOT NULL
"""

CLEAN_SUPPLY = f"""
SELECT commande_fournisseur_id, fournisseur_id, produit_id, quantite, prix_unitaire, date_commande,
       date_livraison_prevue, date_livraison_reelle,
       (date_livraison_reelle - date_livraison_prevue)::INTEGER AS retard_jours, statut, entrepot_destination,
       _source_batch_id
FROM (
  SELECT {_int('commande_fournisseur_id')} AS commande_fournisseur_id, {_int('fournisseur_id')} AS fournisseur_id,
         {_int('produit_id')} AS produit_id, {_int('quantite')} AS quantite,
         {_dec('prix_unitaire', 10, 2)} AS prix_unitaire, {_date('date_commande')} AS date_commande,
         {_date('date_livraison_prevue')} AS date_livraison_prevue,
         {_date('date_livraison_reelle')} AS date_livraison_reelle, {_code('statut')} AS statut,
         entrepot_destination, _batch_id AS _source_batch_id
  FROM {_latest('raw_supply_chain', 'commande_fournisseur_id')})
WHERE commande_fournisseur_id IS NOT NULL AND date_commande IS NOT NULL
"""

CLEAN_SANITARY = f"""
SELECT controle_id, ligne_production, type_controle, date_controle, resultat, mesure_valeur, mesure_unite,
       seuil_min, seuil_max, (mesure_valeur >= seuil_min AND mesure_valeur <= seuil_max) AS is_dans_seuils,
       operateur, commentaire, _source_batch_id
FROM (
  SELECT {_int('controle_id')} AS controle_id, ligne_production, {_code('type_controle')} AS type_controle,
         {_ts('date_controle')} AS date_controle, {_code('resultat')} AS resultat,
         {_dec('mesure_valeur', 10, 4)} AS mesure_valeur, mesure_unite, {_dec('seuil_min', 10, 4)} AS seuil_min,
         {_dec('seuil_max', 10, 4)} AS seuil_max, operateur, commentaire, _batch_id AS _source_batch_id
  FROM {_latest('raw_process_sanitaire', 'controle_id')})
WHERE controle_id IS NOT NULL AND date_controle IS NOT NULL
"""

CLEAN_ORDERS = f"""
WITH o AS (
  SELECT {_int('commande_id')} AS commande_id, {_int('client_id')} AS client_id,
         {_date('date_commande')} AS date_commande, {_date('date_livraison')} AS date_livraison,
         {_code('statut_commande')} AS statut_commande, {_dec('montant_total_ht', 12, 2)} AS montant_total_ht,
         coalesce({_dec('remise_pct', 5, 2)}, 0)::DECIMAL(5,2) AS remise_pct,
         {_int('commercial_id')} AS commercial_id, {_code('canal_vente')} AS canal_vente,
         _batch_id AS _source_batch_id
  FROM {_latest('raw_erp_sales', 'commande_id')}),
n AS (
  SELECT {_int('commande_id')} AS cid, count(DISTINCT ligne_id) AS nb_lignes
  FROM raw_sales_lines WHERE ligne_id IS NOT NULL GROUP BY 1)
SELECT commande_id, client_id, date_commande, date_livraison, statut_commande, montant_total_ht, remise_pct,
       (round(montant_total_ht * (100 - remise_pct), 0) * 0.01)::DECIMAL(12,2) AS montant_apres_remise,
       commercial_id, canal_vente, coalesce(n.nb_lignes, 0) AS nb_lignes, _source_batch_id
FROM o LEFT JOIN n ON n.cid = o.commande_id
WHERE commande_id IS NOT NULL AND client_id IS NOT NULL
"""

CLEAN_ORDER_LINES = f"""
SELECT ligne_id, commande_id, produit_id, quantite, prix_unitaire_ht, remise_ligne_pct,
       (round(quantite * prix_unitaire_ht * (100 - remise_ligne_pct), 0) * 0.01)::DECIMAL(12,2) AS montant_ligne_ht,
       _source_batch_id
FROM (
  SELECT {_int('ligne_id')} AS ligne_id, {_int('commande_id')} AS commande_id, {_int('produit_id')} AS produit_id,
         {_int('quantite')} AS quantite, {_dec('prix_unitaire_ht', 10, 2)} AS prix_unitaire_ht,
         coalesce({_dec('remise_ligne_pct', 5, 2)}, 0)::DECIMAL(5,2) AS remise_ligne_pct,
         _batch_id AS _source_batch_id
  FROM {_latest('raw_sales_lines', 'ligne_id')})
WHERE ligne_id IS NOT NULL AND quantite > 0
"""

CLEAN_READINGS = f"""
SELECT event_id, capteur_id, type_mesure, valeur, unite, timestamp_capteur, ligne_production, zone, qualite_signal,
       CASE WHEN type_mesure = 'temperature' AND (valeur < -50 OR valeur > 500) THEN TRUE
            WHEN type_mesure = 'pression' AND (valeur < 0 OR valeur > 1000) THEN TRUE
            WHEN type_mesure = 'humidite' AND (valeur < 0 OR valeur > 100) THEN TRUE
            ELSE FALSE END AS is_anomalie,
       _source_batch_id
FROM (
  SELECT {_long('event_id')} AS event_id, capteur_id, {_code('type_mesure')} AS type_mesure, valeur,
         {_code('unite')} AS unite, {_ts('timestamp_capteur')} AS timestamp_capteur, ligne_production, zone,
         qualite_signal, _batch_id AS _source_batch_id
  FROM {latest_version_sql('(SELECT * FROM raw_iot_stream WHERE valeur IS NOT NULL AND capteur_id IS NOT NULL AND qualite_signal > 50)', 'event_id', BRONZE_COLUMNS['raw_iot_stream'])})
WHERE event_id IS NOT NULL AND valeur IS NOT NULL AND timestamp_capteur IS NOT NULL
  AND timestamp_capteur >= TIMESTAMP '2026-11-01 00:00:00'
"""

CLEAN_MAILS = f"""
SELECT {_long('mail_id')} AS mail_id, expediteur, destinataire, sujet,
       regexp_replace(regexp_replace(corps, '\\r\\n|\\t', ' ', 'g'), '[\\x00-\\x1F\\x7F-\\x9F]', '', 'g') AS corps_nettoye,
       {_ts('date_envoi')} AS date_envoi,
       coalesce(CASE WHEN json_valid(pieces_jointes) AND json_type(pieces_jointes) = 'ARRAY'
                     THEN json_array_length(pieces_jointes) END, 0)::INTEGER AS nb_pieces_jointes,
       CASE WHEN corps_nettoye LIKE '% le %' OR corps_nettoye LIKE '% de %' THEN 'fr'
            WHEN corps_nettoye LIKE '% the %' THEN 'en' ELSE 'unknown' END AS langue_detectee
FROM raw_mails
"""


CONFORM_SILVER_TABLES = f"""
SELECT 'clean_clients' AS table_name, client_id::VARCHAR AS row_id, 'raison_sociale' AS column_name, 'not_null' AS rule FROM ({CLEAN_CLIENTS}) WHERE raison_sociale IS NULL
UNION ALL
SELECT 'clean_clients' AS table_name, client_id::VARCHAR AS row_id, 'type_client' AS column_name, 'not_null' AS rule FROM ({CLEAN_CLIENTS}) WHERE type_client IS NULL
UNION ALL
SELECT 'clean_produits' AS table_name, produit_id::VARCHAR AS row_id, 'nom_produit' AS column_name, 'not_null' AS rule FROM ({CLEAN_PRODUCTS}) WHERE nom_produit IS NULL
UNION ALL
SELECT 'clean_produits' AS table_name, produit_id::VARCHAR AS row_id, 'categorie' AS column_name, 'not_null' AS rule FROM ({CLEAN_PRODUCTS}) WHERE categorie IS NULL
UNION ALL
SELECT 'clean_finance_transactions' AS table_name, transaction_id::VARCHAR AS row_id, 'date_transaction' AS column_name, 'not_null' AS rule FROM ({CLEAN_TRANSACTIONS}) WHERE date_transaction IS NULL
UNION ALL
SELECT 'clean_finance_transactions' AS table_name, transaction_id::VARCHAR AS row_id, 'type_transaction' AS column_name, 'not_null' AS rule FROM ({CLEAN_TRANSACTIONS}) WHERE type_transaction IS NULL
UNION ALL
SELECT 'clean_finance_transactions' AS table_name, transaction_id::VARCHAR AS row_id, 'montant_ht' AS column_name, 'not_null' AS rule FROM ({CLEAN_TRANSACTIONS}) WHERE montant_ht IS NULL
UNION ALL
SELECT 'clean_bilans_comptables' AS table_name, bilan_id::VARCHAR AS row_id, 'annee_fiscale' AS column_name, 'not_null' AS rule FROM ({CLEAN_BALANCE_SHEETS}) WHERE annee_fiscale IS NULL
UNION ALL
SELECT 'clean_bilans_comptables' AS table_name, bilan_id::VARCHAR AS row_id, 'type_bilan' AS column_name, 'not_null' AS rule FROM ({CLEAN_BALANCE_SHEETS}) WHERE type_bilan IS NULL
UNION ALL
SELECT 'clean_bilans_comptables' AS table_name, bilan_id::VARCHAR AS row_id, 'poste_comptable' AS column_name, 'not_null' AS rule FROM ({CLEAN_BALANCE_SHEETS}) WHERE poste_comptable IS NULL
UNION ALL
SELECT 'clean_bilans_comptables' AS table_name, bilan_id::VARCHAR AS row_id, 'montant' AS column_name, 'not_null' AS rule FROM ({CLEAN_BALANCE_SHEETS}) WHERE montant IS NULL
UNION ALL
SELECT 'clean_operations_production' AS table_name, ordre_fabrication_id::VARCHAR AS row_id, 'produit_id' AS column_name, 'not_null' AS rule FROM ({CLEAN_PRODUCTION}) WHERE produit_id IS NULL
UNION ALL
SELECT 'clean_operations_production' AS table_name, ordre_fabrication_id::VARCHAR AS row_id, 'ligne_production' AS column_name, 'not_null' AS rule FROM ({CLEAN_PRODUCTION}) WHERE ligne_production IS NULL
UNION ALL
SELECT 'clean_operations_production' AS table_name, ordre_fabrication_id::VARCHAR AS row_id, 'statut' AS column_name, 'not_null' AS rule FROM ({CLEAN_PRODUCTION}) WHERE statut IS NULL
UNION ALL
SELECT 'clean_supply_chain' AS table_name, commande_fournisseur_id::VARCHAR AS row_id, 'fournisseur_id' AS column_name, 'not_null' AS rule FROM ({CLEAN_SUPPLY}) WHERE fournisseur_id IS NULL
UNION ALL
SELECT 'clean_supply_chain' AS table_name, commande_fournisseur_id::VARCHAR AS row_id, 'produit_id' AS column_name, 'not_null' AS rule FROM ({CLEAN_SUPPLY}) WHERE produit_id IS NULL
UNION ALL
SELECT 'clean_supply_chain' AS table_name, commande_fournisseur_id::VARCHAR AS row_id, 'quantite' AS column_name, 'not_null' AS rule FROM ({CLEAN_SUPPLY}) WHERE quantite IS NULL
UNION ALL
SELECT 'clean_supply_chain' AS table_name, commande_fournisseur_id::VARCHAR AS row_id, 'date_commande' AS column_name, 'not_null' AS rule FROM ({CLEAN_SUPPLY}) WHERE date_commande IS NULL
UNION ALL
SELECT 'clean_supply_chain' AS table_name, commande_fournisseur_id::VARCHAR AS row_id, 'statut' AS column_name, 'not_null' AS rule FROM ({CLEAN_SUPPLY}) WHERE statut IS NULL
UNION ALL
SELECT 'clean_process_sanitaire' AS table_name, controle_id::VARCHAR AS row_id, 'ligne_production' AS column_name, 'not_null' AS rule FROM ({CLEAN_SANITARY}) WHERE ligne_production IS NULL
UNION ALL
SELECT 'clean_process_sanitaire' AS table_name, controle_id::VARCHAR AS row_id, 'type_controle' AS column_name, 'not_null' AS rule FROM ({CLEAN_SANITARY}) WHERE type_controle IS NULL
UNION ALL
SELECT 'clean_process_sanitaire' AS table_name, controle_id::VARCHAR AS row_id, 'date_controle' AS column_name, 'not_null' AS rule FROM ({CLEAN_SANITARY}) WHERE date_controle IS NULL
UNION ALL
SELECT 'clean_process_sanitaire' AS table_name, controle_id::VARCHAR AS row_id, 'resultat' AS column_name, 'not_null' AS rule FROM ({CLEAN_SANITARY}) WHERE resultat IS NULL
UNION ALL
SELECT 'clean_sales_orders' AS table_name, commande_id::VARCHAR AS row_id, 'client_id' AS column_name, 'not_null' AS rule FROM ({CLEAN_ORDERS}) WHERE client_id IS NULL
UNION ALL
SELECT 'clean_sales_orders' AS table_name, commande_id::VARCHAR AS row_id, 'date_commande' AS column_name, 'not_null' AS rule FROM ({CLEAN_ORDERS}) WHERE date_commande IS NULL
UNION ALL
SELECT 'clean_sales_orders' AS table_name, commande_id::VARCHAR AS row_id, 'statut_commande' AS column_name, 'not_null' AS rule FROM ({CLEAN_ORDERS}) WHERE statut_commande IS NULL
UNION ALL
SELECT 'clean_sales_distributions' AS table_name, ligne_id::VARCHAR AS row_id, 'commande_id' AS column_name, 'not_null' AS rule FROM ({CLEAN_ORDER_LINES}) WHERE commande_id IS NULL
UNION ALL
SELECT 'clean_sales_distributions' AS table_name, ligne_id::VARCHAR AS row_id, 'produit_id' AS column_name, 'not_null' AS rule FROM ({CLEAN_ORDER_LINES}) WHERE produit_id IS NULL
UNION ALL
SELECT 'clean_sales_distributions' AS table_name, ligne_id::VARCHAR AS row_id, 'quantite' AS column_name, 'not_null' AS rule FROM ({CLEAN_ORDER_LINES}) WHERE quantite IS NULL
UNION ALL
SELECT 'clean_sales_distributions' AS table_name, ligne_id::VARCHAR AS row_id, 'prix_unitaire_ht' AS column_name, 'not_null' AS rule FROM ({CLEAN_ORDER_LINES}) WHERE prix_unitaire_ht IS NULL
UNION ALL
SELECT 'clean_iot_measures' AS table_name, event_id::VARCHAR AS row_id, 'capteur_id' AS column_name, 'not_null' AS rule FROM ({CLEAN_READINGS}) WHERE capteur_id IS NULL
UNION ALL
SELECT 'clean_iot_measures' AS table_name, event_id::VARCHAR AS row_id, 'type_mesure' AS column_name, 'not_null' AS rule FROM ({CLEAN_READINGS}) WHERE type_mesure IS NULL
UNION ALL
SELECT 'clean_iot_measures' AS table_name, event_id::VARCHAR AS row_id, 'valeur' AS column_name, 'not_null' AS rule FROM ({CLEAN_READINGS}) WHERE valeur IS NULL
UNION ALL
SELECT 'clean_iot_measures' AS table_name, event_id::VARCHAR AS row_id, 'unite' AS column_name, 'not_null' AS rule FROM ({CLEAN_READINGS}) WHERE unite IS NULL
UNION ALL
SELECT 'clean_iot_measures' AS table_name, event_id::VARCHAR AS row_id, 'timestamp_capteur' AS column_name, 'not_null' AS rule FROM ({CLEAN_READINGS}) WHERE timestamp_capteur IS NULL
"""
