"""The dashboard tiles, alerts and grading written as DuckDB SQL over the bronze stream table."""

from __future__ import annotations

LANDED = """(SELECT event_id, capteur_id, type_mesure, valeur, unite, timestamp_capteur, ligne_production, zone,
                 qualite_signal, try_cast(timestamp_capteur AS TIMESTAMPTZ)::TIMESTAMP AS ts
          FROM raw_iot_stream WHERE valeur IS NOT NULL AND capteur_id IS NOT NULL AND qualite_signal > 50)"""

AS_OF = "TIMESTAMP '2026-12-01 00:00:00'"


def _gauge(type_mesure: str) -> str:
    return f"""SELECT avg(valeur) AS valeur_moyenne, count(*) AS nb_events FROM {LANDED}
WHERE type_mesure = '{type_mesure}' AND ts > {AS_OF} - INTERVAL 5 MINUTE"""


GAUGE_TEMPERATURE = _gauge("temperature")
GAUGE_PRESSURE = _gauge("pression")
GAUGE_HUMIDITY = _gauge("humidite")

MINUTE_TIMELINE = f"""
SELECT type_mesure, date_trunc('minute', ts) AS minute, avg(valeur) AS valeur_moyenne FROM {LANDED}
WHERE ts > {AS_OF} - INTERVAL 30 MINUTE GROUP BY 1, 2
"""

ZONE_HEATMAP = f"""
SELECT ligne_production, zone, avg(valeur) AS valeur_moyenne FROM {LANDED}
WHERE type_mesure = 'temperature' AND ts > {AS_OF} - INTERVAL 15 MINUTE GROUP BY 1, 2
"""

COUNT_ABOVE_P99 = f"""
WITH h AS (SELECT valeur FROM {LANDED} WHERE ts > {AS_OF} - INTERVAL 1 HOUR AND valeur IS NOT NULL),
p AS (SELECT quantile_disc(valeur, 0.99) AS p99 FROM h)
SELECT count(*) AS nb_anomalies FROM h, p WHERE h.valeur > p.p99
"""

_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("ts", "event_id", "capteur_id", "type_mesure", "valeur", "unite", "timestamp_capteur",
              "ligne_production", "zone", "qualite_signal")
)

LATEST_EVENTS = f"""
SELECT row_number() OVER (ORDER BY {_ORDER})::INTEGER AS rang, event_id,
       capteur_id, type_mesure, valeur, unite, ts AS timestamp_capteur, ligne_production, zone, qualite_signal
FROM {LANDED} ORDER BY {_ORDER} LIMIT 50
"""

GRADE_BY_THRESHOLD = f"""
WITH limits(famille, type_mesure, seuil_warning, seuil_critical) AS (VALUES
  ('PROD', 'temperature', 150.0, 180.0), ('PROD', 'pression', 300.0, 400.0), ('PROD', 'humidite', 85.0, 95.0),
  ('STOCK', 'temperature', 30.0, 40.0), ('LABO', 'temperature', 25.0, 30.0)),
e AS (SELECT event_id, capteur_id, split_part(capteur_id, '-', 2) AS famille,
             lower(trim(type_mesure, ' ')) AS type_mesure, valeur FROM {LANDED})
SELECT e.event_id, e.capteur_id, e.famille, e.type_mesure, e.valeur, l.seuil_warning::DOUBLE AS seuil_warning,
       l.seuil_critical::DOUBLE AS seuil_critical,
       CASE WHEN l.seuil_critical IS NULL THEN NULL WHEN e.valeur >= l.seuil_critical THEN 'critical'
            WHEN e.valeur >= l.seuil_warning THEN 'warning' ELSE 'normal' END AS niveau
FROM e LEFT JOIN limits l ON l.famille = e.famille AND l.type_mesure = e.type_mesure
"""

EXPORT_RECENT_EVENTS = f"""
SELECT 'evt-' || event_id AS id, capteur_id, type_mesure, valeur, ts AS timestamp_capteur FROM {LANDED}
WHERE ts > {AS_OF} - INTERVAL 86400 SECOND
"""

SENSOR_STREAM_INGEST = """
SELECT event_id, capteur_id, type_mesure, valeur, unite, timestamp_capteur, ligne_production, zone, qualite_signal
FROM raw_iot_stream WHERE valeur IS NOT NULL AND capteur_id IS NOT NULL AND qualite_signal > 50
"""

STREAM_TUMBLING_STATS = """
WITH e AS (SELECT *, try_cast(timestamp_capteur AS TIMESTAMPTZ)::TIMESTAMP AS ts FROM raw_iot_stream)
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE
         AS window_end, capteur_id, type_mesure, ligne_production, zone, avg(valeur) AS valeur_moyenne,
       min(valeur) AS valeur_min, max(valeur) AS valeur_max, count(*) AS nb_mesures
FROM e WHERE ts IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
"""

LOAD_INCREMENTAL = """
SELECT * FROM raw_erp_sales WHERE try_cast(date_modification AS TIMESTAMP) >= TIMESTAMP '1900-01-01'
"""

CHANGED_ORDER_LINES = """
SELECT l.* FROM raw_sales_lines l
WHERE CASE WHEN regexp_full_match(l.commande_id, ' *[+-]?[0-9]+ *') THEN try_cast(trim(l.commande_id) AS INTEGER) END
      IN (SELECT CASE WHEN regexp_full_match(commande_id, ' *[+-]?[0-9]+ *')
                      THEN try_cast(trim(commande_id) AS INTEGER) END
          FROM raw_erp_sales WHERE try_cast(date_modification AS TIMESTAMP) >= TIMESTAMP '1900-01-01')
"""
