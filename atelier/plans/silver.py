"""Bronze to silver: typed, normalised, newest version per key.

Each cleaner follows the same order: keep the newest version of each raw key
text (before any cast, so ``'7'`` and ``'07'`` are different keys and an
invalid newest version removes its key), cast leniently, derive columns, drop
rows failing the table's required columns, and project the silver schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.functions.parsing import (
    normalize_code,
    to_boolean,
    to_date,
    to_decimal,
    to_int,
    to_long,
    to_timestamp,
)
from atelier.functions.text import clean_text, count_attachments, detect_language
from atelier.operators.dedup import conform, latest_per_key, require_not_null

CLEAN_CLIENTS = (
    "client_id INT, raison_sociale STRING, type_client STRING, siret STRING, adresse STRING, "
    "code_postal STRING, ville STRING, pays STRING, telephone STRING, email STRING, "
    "contact_principal STRING, date_creation DATE, is_active BOOLEAN, _source_batch_id STRING"
)
CLEAN_PRODUCTS = (
    "produit_id INT, nom_produit STRING, categorie STRING, sous_categorie STRING, reference STRING, "
    "prix_catalogue_ht DECIMAL(10,2), unite_vente STRING, poids_kg DECIMAL(8,3), fournisseur_id INT, "
    "is_active BOOLEAN, _source_batch_id STRING"
)
CLEAN_TRANSACTIONS = (
    "transaction_id INT, date_transaction DATE, type_transaction STRING, client_id INT, "
    "montant_ht DECIMAL(12,2), montant_tva DECIMAL(12,2), montant_ttc DECIMAL(12,2), devise STRING, "
    "compte_comptable STRING, centre_cout STRING, description STRING, statut STRING, _source_batch_id STRING"
)
CLEAN_BALANCE_SHEETS = (
    "bilan_id INT, annee_fiscale INT, type_bilan STRING, poste_comptable STRING, libelle STRING, "
    "montant DECIMAL(15,2), devise STRING, date_cloture DATE, _source_batch_id STRING"
)
CLEAN_PRODUCTION = (
    "ordre_fabrication_id INT, produit_id INT, ligne_production STRING, quantite_prevue INT, "
    "quantite_produite INT, date_debut TIMESTAMP, date_fin TIMESTAMP, duree_heures DECIMAL(12,2), "
    "statut STRING, operateur STRING, taux_rendement DECIMAL(12,2), _source_batch_id STRING"
)
CLEAN_SUPPLY = (
    "commande_fournisseur_id INT, fournisseur_id INT, produit_id INT, quantite INT, prix_unitaire DECIMAL(10,2), "
    "date_commande DATE, date_livraison_prevue DATE, date_livraison_reelle DATE, retard_jours INT, "
    "statut STRING, entrepot_destination STRING, _source_batch_id STRING"
)
CLEAN_SANITARY = (
    "controle_id INT, ligne_production STRING, type_controle STRING, date_controle TIMESTAMP, resultat STRING, "
    "mesure_valeur DECIMAL(10,4), mesure_unite STRING, seuil_min DECIMAL(10,4), seuil_max DECIMAL(10,4), "
    "is_dans_seuils BOOLEAN, operateur STRING, commentaire STRING, _source_batch_id STRING"
)
CLEAN_ORDERS = (
    "commande_id INT, client_id INT, date_commande DATE, date_livraison DATE, statut_commande STRING, "
    "montant_total_ht DECIMAL(12,2), remise_pct DECIMAL(5,2), montant_apres_remise DECIMAL(12,2), "
    "commercial_id INT, canal_vente STRING, nb_lignes BIGINT, _source_batch_id STRING"
)
CLEAN_ORDER_LINES = (
    "ligne_id INT, commande_id INT, produit_id INT, quantite INT, prix_unitaire_ht DECIMAL(10,2), "
    "remise_ligne_pct DECIMAL(5,2), montant_ligne_ht DECIMAL(12,2), _source_batch_id STRING"
)
CLEAN_READINGS = (
    "event_id BIGINT, capteur_id STRING, type_mesure STRING, valeur DOUBLE, unite STRING, "
    "timestamp_capteur TIMESTAMP, ligne_production STRING, zone STRING, qualite_signal DOUBLE, "
    "is_anomalie BOOLEAN, _source_batch_id STRING"
)
CLEAN_MAILS = (
    "mail_id BIGINT, expediteur STRING, destinataire STRING, sujet STRING, corps_nettoye STRING, "
    "date_envoi TIMESTAMP, nb_pieces_jointes INT, langue_detectee STRING"
)

# Plausible ranges per normalised measurement type; a reading strictly outside
# is a sensor fault. Other types are never flagged.
PLAUSIBLE_RANGES = {"temperature": (-50.0, 500.0), "pression": (0.0, 1000.0), "humidite": (0.0, 100.0)}
# Minimum signal quality (exclusive) for an event to be landed from the stream.
MIN_SIGNAL_QUALITY = 50.0


def client_values(raw: DataFrame, *keep: Column) -> DataFrame:
    """The cleaned values of every client row, whatever its version, followed by the columns to ``keep``."""
    return raw.select(
        to_int("client_id").alias("client_id"),
        F.trim(F.upper("raison_sociale")).alias("raison_sociale"),
        normalize_code("type_client").alias("type_client"),
        "siret",
        "adresse",
        F.lpad("code_postal", 5, "0").alias("code_postal"),
        "ville",
        F.coalesce(F.col("pays"), F.lit("France")).alias("pays"),
        "telephone",
        normalize_code("email").alias("email"),
        "contact_principal",
        to_date("date_creation").alias("date_creation"),
        F.lit(True).alias("is_active"),
        F.col("_batch_id").alias("_source_batch_id"),
        *keep,
    )


def clean_clients(raw: DataFrame) -> DataFrame:
    """Client master: upper-cased trimmed name, normalised type and email,
    France by default, five-character postcode, always active."""
    df = client_values(latest_per_key(raw, "client_id"))
    return conform(require_not_null(df, "client_id", "raison_sociale"), CLEAN_CLIENTS)


def clean_products(raw: DataFrame) -> DataFrame:
    """Product catalogue: typed price, weight and supplier, boolean activity."""
    df = latest_per_key(raw, "produit_id")
    df = df.select(
        to_int("produit_id").alias("produit_id"),
        "nom_produit",
        normalize_code("categorie").alias("categorie"),
        "sous_categorie",
        "reference",
        to_decimal("prix_catalogue_ht", 10, 2).alias("prix_catalogue_ht"),
        "unite_vente",
        to_decimal("poids_kg", 8, 3).alias("poids_kg"),
        to_int("fournisseur_id").alias("fournisseur_id"),
        to_boolean("actif").alias("is_active"),
        F.col("_batch_id").alias("_source_batch_id"),
    )
    return conform(require_not_null(df, "produit_id", "nom_produit"), CLEAN_PRODUCTS)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Accounting transactions; the after-tax amount falls back to net + VAT."""
    df = latest_per_key(raw, "transaction_id")
    ht = to_decimal("montant_ht", 12, 2)
    tva = to_decimal("montant_tva", 12, 2)
    df = df.select(
        to_int("transaction_id").alias("transaction_id"),
        to_date("date_transaction").alias("date_transaction"),
        normalize_code("type_transaction").alias("type_transaction"),
        to_int("client_id").alias("client_id"),
        ht.alias("montant_ht"),
        tva.alias("montant_tva"),
        F.coalesce(to_decimal("montant_ttc", 12, 2), ht + F.coalesce(tva, F.lit(0).cast("decimal(12,2)")))
        .try_cast("decimal(12,2)")
        .alias("montant_ttc"),
        F.coalesce(F.col("devise"), F.lit("EUR")).alias("devise"),
        "compte_comptable",
        "centre_cout",
        "description",
        "statut",
        F.col("_batch_id").alias("_source_batch_id"),
    )
    return conform(require_not_null(df, "transaction_id", "montant_ht"), CLEAN_TRANSACTIONS)


def clean_balance_sheets(raw: DataFrame) -> DataFrame:
    """Balance-sheet lines with typed year, amount and closing date."""
    df = latest_per_key(raw, "bilan_id")
    df = df.select(
        to_int("bilan_id").alias("bilan_id"),
        to_int("annee_fiscale").alias("annee_fiscale"),
        normalize_code("type_bilan").alias("type_bilan"),
        "poste_comptable",
        "libelle",
        to_decimal("montant", 15, 2).alias("montant"),
        F.coalesce(F.col("devise"), F.lit("EUR")).alias("devise"),
        to_date("date_cloture").alias("date_cloture"),
        F.col("_batch_id").alias("_source_batch_id"),
    )
    return conform(require_not_null(df, "bilan_id", "montant"), CLEAN_BALANCE_SHEETS)


def clean_production(raw: DataFrame) -> DataFrame:
    """Work orders with duration in hours and yield percentage.

    Duration is whole seconds / 3600 and yield produced × 100 / planned, both
    in exact decimal arithmetic and rounded half up to 2 places.
    """
    df = latest_per_key(raw, "ordre_fabrication_id")
    start = to_timestamp("date_debut")
    end = to_timestamp("date_fin")
    planned = to_int("quantite_prevue")
    produced = to_int("quantite_produite")
    seconds = (F.unix_timestamp(end) - F.unix_timestamp(start)).cast("decimal(20,0)")
    df = df.select(
        to_int("ordre_fabrication_id").alias("ordre_fabrication_id"),
        to_int("produit_id").alias("produit_id"),
        "ligne_production",
        planned.alias("quantite_prevue"),
        produced.alias("quantite_produite"),
        start.alias("date_debut"),
        end.alias("date_fin"),
        F.round(seconds / F.lit(3600).cast("decimal(4,0)"), 2).alias("duree_heures"),
        normalize_code("statut").alias("statut"),
        "operateur",
        F.when(
            planned > 0,
            F.round(
                produced.cast("decimal(10,0)") * F.lit(100).cast("decimal(3,0)") / planned.cast("decimal(10,0)"), 2
            ),
        ).alias("taux_rendement"),
        F.col("_batch_id").alias("_source_batch_id"),
    )
    return conform(require_not_null(df, "ordre_fabrication_id", "statut"), CLEAN_PRODUCTION)


def clean_supply(raw: DataFrame) -> DataFrame:
    """Supplier orders with delivery delay in days (negative when early)."""
    df = latest_per_key(raw, "commande_fournisseur_id")
    planned = to_date("date_livraison_prevue")
    actual = to_date("date_livraison_reelle")
    df = df.select(
        to_int("commande_fournisseur_id").alias("commande_fournisseur_id"),
        to_int("fournisseur_id").alias("fournisseur_id"),
        to_int("produit_id").alias("produit_id"),
        to_int("quantite").alias("quantite"),
        to_decimal("prix_unitaire", 10, 2).alias("prix_unitaire"),
        to_date("date_commande").alias("date_commande"),
        planned.alias("date_livraison_prevue"),
        actual.alias("date_livraison_reelle"),
        F.datediff(actual, planned).alias("retard_jours"),
        normalize_code("statut").alias("statut"),
        "entrepot_destination",
        F.col("_batch_id").alias("_source_batch_id"),
    )
    return conform(require_not_null(df, "commande_fournisseur_id", "date_commande"), CLEAN_SUPPLY)


def clean_sanitary(raw: DataFrame) -> DataFrame:
    """Sanitary checks with a three-valued within-limits flag."""
    df = latest_per_key(raw, "controle_id")
    value = to_decimal("mesure_valeur", 10, 4)
    lo = to_decimal("seuil_min", 10, 4)
    hi = to_decimal("seuil_max", 10, 4)
    df = df.select(
        to_int("controle_id").alias("controle_id"),
        "ligne_production",
        normalize_code("type_controle").alias("type_controle"),
        to_timestamp("date_controle").alias("date_controle"),
        normalize_code("resultat").alias("resultat"),
        value.alias("mesure_valeur"),
        "mesure_unite",
        lo.alias("seuil_min"),
        hi.alias("seuil_max"),
        ((value >= lo) & (value <= hi)).alias("is_dans_seuils"),
        "operateur",
        "commentaire",
        F.col("_batch_id").alias("_source_batch_id"),
    )
    return conform(require_not_null(df, "controle_id", "date_controle"), CLEAN_SANITARY)


def raw_line_counts(raw_lines: DataFrame) -> DataFrame:
    """Distinct raw line ids per integer order id, before any line cleaning."""
    return (
        raw_lines.select(to_int("commande_id").alias("commande_id"), "ligne_id")
        .where(F.col("commande_id").isNotNull() & F.col("ligne_id").isNotNull())
        .groupBy("commande_id")
        .agg(F.count_distinct("ligne_id").alias("nb_lignes"))
    )


def clean_orders(raw: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Sales order headers with the discounted total and the raw line count."""
    df = latest_per_key(raw, "commande_id")
    total = to_decimal("montant_total_ht", 12, 2)
    pct = F.coalesce(to_decimal("remise_pct", 5, 2), F.lit(0).cast("decimal(5,2)"))
    df = df.select(
        to_int("commande_id").alias("commande_id"),
        to_int("client_id").alias("client_id"),
        to_date("date_commande").alias("date_commande"),
        to_date("date_livraison").alias("date_livraison"),
        normalize_code("statut_commande").alias("statut_commande"),
        total.alias("montant_total_ht"),
        pct.alias("remise_pct"),
        F.round(total * (F.lit(1) - pct / F.lit(100)), 2).alias("montant_apres_remise"),
        to_int("commercial_id").alias("commercial_id"),
        normalize_code("canal_vente").alias("canal_vente"),
        F.col("_batch_id").alias("_source_batch_id"),
    )
    df = require_not_null(df, "commande_id", "client_id")
    df = df.join(raw_line_counts(raw_lines), "commande_id", "left").withColumn(
        "nb_lignes", F.coalesce(F.col("nb_lignes"), F.lit(0).cast("bigint"))
    )
    return conform(df, CLEAN_ORDERS)


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Order lines; the line amount is recomputed from quantity, price and discount."""
    df = latest_per_key(raw, "ligne_id")
    qty = to_int("quantite")
    price = to_decimal("prix_unitaire_ht", 10, 2)
    pct = F.coalesce(to_decimal("remise_ligne_pct", 5, 2), F.lit(0).cast("decimal(5,2)"))
    df = df.select(
        to_int("ligne_id").alias("ligne_id"),
        to_int("commande_id").alias("commande_id"),
        to_int("produit_id").alias("produit_id"),
        qty.alias("quantite"),
        price.alias("prix_unitaire_ht"),
        pct.alias("remise_ligne_pct"),
        F.round(qty.cast("decimal(10,0)") * price * (F.lit(1) - pct / F.lit(100)), 2).alias("montant_ligne_ht"),
        F.col("_batch_id").alias("_source_batch_id"),
    )
    df = df.where(F.col("ligne_id").isNotNull() & (F.col("quantite") > 0))
    return conform(df, CLEAN_ORDER_LINES)


def passes_signal_filter(df: DataFrame) -> DataFrame:
    """The stream's landing rule: a value, a sensor id and quality strictly above 50."""
    return df.where(
        F.col("valeur").isNotNull()
        & F.col("capteur_id").isNotNull()
        & (F.col("qualite_signal") > F.lit(MIN_SIGNAL_QUALITY))
    )


def implausible(type_col: str = "type_mesure", value_col: str = "valeur"):
    """True strictly outside the type's plausible range, False otherwise."""
    expr = None
    for typ, (lo, hi) in PLAUSIBLE_RANGES.items():
        cond = (F.col(type_col) == typ) & ((F.col(value_col) < lo) | (F.col(value_col) > hi))
        expr = F.when(cond, F.lit(True)) if expr is None else expr.when(cond, F.lit(True))
    return expr.otherwise(F.lit(False))


def clean_readings(raw: DataFrame, as_of: str = "2026-12-01", days: int = 30) -> DataFrame:
    """Sensor readings of the last ``days`` days, one per event id, with a fault flag.

    The cut-off is ``as_of`` minus ``days`` at midnight UTC, with no upper bound,
    so clocks running ahead stay in.
    """
    df = latest_per_key(passes_signal_filter(raw), "event_id")
    df = df.select(
        to_long("event_id").alias("event_id"),
        "capteur_id",
        normalize_code("type_mesure").alias("type_mesure"),
        "valeur",
        normalize_code("unite").alias("unite"),
        to_timestamp("timestamp_capteur").alias("timestamp_capteur"),
        "ligne_production",
        "zone",
        "qualite_signal",
        F.col("_batch_id").alias("_source_batch_id"),
    ).withColumn("is_anomalie", implausible())
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp")
    df = require_not_null(df, "event_id", "valeur", "timestamp_capteur").where(F.col("timestamp_capteur") >= cutoff)
    return conform(df, CLEAN_READINGS)


def clean_mails(raw: DataFrame) -> DataFrame:
    """Customer mails: typed id and time, normalised body, attachments, language.

    No dedup and no filter: one output row per input row.
    """
    body = clean_text(F.col("corps"))
    df = raw.select(
        to_long("mail_id").alias("mail_id"),
        "expediteur",
        "destinataire",
        "sujet",
        body.alias("corps_nettoye"),
        to_timestamp("date_envoi").alias("date_envoi"),
        count_attachments(F.col("pieces_jointes")).alias("nb_pieces_jointes"),
    ).withColumn("langue_detectee", detect_language(F.col("corps_nettoye")))
    return conform(df, CLEAN_MAILS)
