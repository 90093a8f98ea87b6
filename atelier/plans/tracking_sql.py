"""Rejected records, clients through time and sensor conditions as DuckDB SQL over the bronze tables."""

from __future__ import annotations

from atelier.plans import gold_sql, silver_sql
from atelier.plans.silver_sql import _code, _date, _dec, _half_up_div, _int, _latest, _ts

_NEEDS = {
    "raw_clients": {"client_id": _int("client_id"), "raison_sociale": "raison_sociale"},
    "raw_produits": {"produit_id": _int("produit_id"), "nom_produit": "nom_produit"},
    "raw_erp_finance": {"transaction_id": _int("transaction_id"), "montant_ht": _dec("montant_ht", 12, 2)},
    "raw_erp_bilans": {"bilan_id": _int("bilan_id"), "montant": _dec("montant", 15, 2)},
    "raw_erp_operations": {"ordre_fabrication_id": _int("ordre_fabrication_id"), "statut": "statut"},
    "raw_supply_chain": {
        "commande_fournisseur_id": _int("commande_fournisseur_id"), "date_commande": _date("date_commande")
    },
    "raw_process_sanitaire": {"controle_id": _int("controle_id"), "date_controle": _ts("date_controle")},
    "raw_erp_sales": {"commande_id": _int("commande_id"), "client_id": _int("client_id")},
    "raw_sales_lines": {"ligne_id": _int("ligne_id"), "quantite": f"nullif(greatest({_int('quantite')}, 0), 0)"},
}


def _rejects(table: str) -> str:
    (key, _), *_rest = _NEEDS[table].items()
    sound = " AND ".join(f"({value}) IS NOT NULL" for value in _NEEDS[table].values())
    failed = ", ".join(f"CASE WHEN ({value}) IS NULL THEN '{c}' END" for c, value in _NEEDS[table].items())
    return f"""
    SELECT '{table}' AS table_name, l.{key} AS row_key,
           list_filter([{failed}], lambda c: c IS NOT NULL) AS failed_columns,
           EXISTS (SELECT 1 FROM (SELECT {key} AS k FROM {table} WHERE {sound}) s WHERE s.k = l.{key}) AS recoverable
    FROM {_latest(table, key)} l WHERE NOT ({sound})"""


REJECTED_RECORDS = " UNION ALL ".join(f"({_rejects(table)})" for table in _NEEDS)

CLIENT_HISTORY = f"""
WITH typed AS (
  SELECT {_int("client_id")} AS id, _ingestion_ts AS ts, upper(trim(raison_sociale, ' ')) AS nom,
         {_code("type_client")} AS typ, ville, coalesce(pays, 'France') AS pays,
         row_number() OVER (PARTITION BY {_int("client_id")}, _ingestion_ts ORDER BY _batch_id DESC NULLS LAST,
           client_id DESC NULLS LAST, raison_sociale DESC NULLS LAST, type_client DESC NULLS LAST,
           siret DESC NULLS LAST, adresse DESC NULLS LAST, code_postal DESC NULLS LAST, ville DESC NULLS LAST,
           pays DESC NULLS LAST, telephone DESC NULLS LAST, email DESC NULLS LAST,
           contact_principal DESC NULLS LAST, date_creation DESC NULLS LAST) AS n
  FROM raw_clients WHERE raison_sociale IS NOT NULL AND ({_int("client_id")}) IS NOT NULL),
starts AS (
  SELECT *, lag(nom) OVER w IS DISTINCT FROM nom OR lag(typ) OVER w IS DISTINCT FROM typ
         OR lag(ville) OVER w IS DISTINCT FROM ville OR lag(pays) OVER w IS DISTINCT FROM pays AS new
  FROM typed WHERE n = 1 WINDOW w AS (PARTITION BY id ORDER BY ts)),
ends AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS until FROM starts WHERE new)
SELECT id AS client_id, nom AS raison_sociale, typ AS type_client, ville, pays, ts AS valide_du,
       until AS valide_au, until IS NULL AS est_courant FROM ends
"""

CLIENT_RETENTION = f"""
WITH o AS (
  SELECT client_id, date_trunc('month', date_commande)::DATE AS m, coalesce(montant_apres_remise, 0) AS ca
  FROM ({silver_sql.CLEAN_ORDERS}) WHERE date_commande < DATE '2026-12-01'),
firsts AS (SELECT client_id, min(m) AS c FROM o GROUP BY client_id),
sizes AS (SELECT c, count(*) AS size FROM firsts GROUP BY c),
months AS (SELECT c, size, unnest(generate_series(c::TIMESTAMP, TIMESTAMP '2026-11-01', INTERVAL 1 MONTH))::DATE AS m FROM sizes),
activity AS (SELECT c, m, count(DISTINCT o.client_id) AS n, sum(ca) AS ca FROM o JOIN firsts USING (client_id) GROUP BY c, m)
SELECT months.c AS cohorte, datediff('month', months.c, months.m)::INTEGER AS mois_depuis, size AS nb_clients,
       coalesce(n, 0) AS nb_actifs, {_half_up_div("(coalesce(n, 0) * 100)", "size", 2)} AS taux_retention_pct,
       coalesce(ca, 0) AS ca_ht
FROM months LEFT JOIN activity USING (c, m)
"""

WORK_ORDER_CONDITIONS = f"""
WITH p AS (
  SELECT *, row_number() OVER () AS run, upper(trim(ligne_production, ' ' || chr(9))) AS line
  FROM ({silver_sql.CLEAN_PRODUCTION})),
r AS (
  SELECT *, upper(trim(ligne_production, ' ' || chr(9))) AS line,
         CASE WHEN contains(capteur_id, '-') THEN split_part(capteur_id, '-', 2) END AS famille,
         CASE WHEN NOT is_anomalie AND isfinite(valeur) THEN valeur END AS fair
  FROM ({silver_sql.CLEAN_READINGS}))
SELECT ordre_fabrication_id, produit_id, p.line AS ligne_production, date_debut, date_fin, statut, taux_rendement,
       famille, type_mesure, count(*) AS nb_mesures, count(*) - count(fair) AS nb_implausibles,
       avg(fair) AS valeur_moyenne, min(fair) AS valeur_min, max(fair) AS valeur_max
FROM p JOIN r ON p.line = r.line AND timestamp_capteur BETWEEN date_debut AND date_fin
GROUP BY run, ordre_fabrication_id, produit_id, p.line, date_debut, date_fin, statut, taux_rendement, famille, type_mesure
"""

_GROUP = "capteur_id, type_mesure, ligne_production, zone"
_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM r.{c}" for c in _GROUP.split(", "))

IOT_ANOMALY_SUMMARY = f"""
WITH a AS (
  SELECT {_GROUP}, count(*) AS n, count(*) FILTER (severite = 'critical') AS nb_critical,
         count(*) FILTER (severite = 'warning') AS nb_warning, count(*) FILTER (severite = 'info') AS nb_info,
         min(timestamp_detection) AS premiere_detection, max(timestamp_detection) AS derniere_detection
  FROM ({gold_sql.IQR_ANOMALIES})
  WHERE timestamp_detection >= TIMESTAMP '2026-11-30' AND timestamp_detection < TIMESTAMP '2026-12-01' GROUP BY {_GROUP}),
r AS (
  SELECT {_GROUP}, count(*) AS nb_mesures FROM ({silver_sql.CLEAN_READINGS})
  WHERE timestamp_capteur >= TIMESTAMP '2026-11-30' AND timestamp_capteur < TIMESTAMP '2026-12-01' GROUP BY {_GROUP})
SELECT a.capteur_id, a.type_mesure, a.ligne_production, a.zone, nb_critical, nb_warning, nb_info, premiere_detection,
       derniere_detection, nb_mesures, {_half_up_div("(n * 100)", "nb_mesures", 2)} AS taux_anomalie_pct
FROM a JOIN r ON {_SAME}
"""
