"""Validation and parsing of JSON order payloads, JVM-side with the VARIANT type.

``try_parse_json`` rejects unparsable or truncated text and objects that
repeat a key; ``schema_of_variant`` tells a JSON ``null`` (``VOID``) from an
absent key (SQL NULL) and gives each value's JSON type, so no Python runs
per payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.functions.parsing import DECIMAL_TEXT, to_date
from atelier.operators.dedup import conform

# Accepted order statuses, matched exactly (case matters).
ORDER_STATUSES = ("new", "confirmed", "shipped", "delivered", "cancelled")
# Keys every order must carry, in the order their absence is reported.
REQUIRED_KEYS = ("order_id", "client_id", "order_date", "items")

# Follows a payload while it is parsed; must come right after the first value.
END_MARK = "end of order payload"

PARSED_ORDER_COLUMNS = (
    "order_payload STRING, source_system STRING, received_at STRING, _ingestion_ts TIMESTAMP, "
    "_source_file STRING, _batch_id STRING, order_id STRING, client_id STRING, order_date DATE, "
    "delivery_date STRING, status STRING, total_amount DOUBLE, currency STRING"
)


def payload_variant(payload: Column) -> Column:
    """The payload as a VARIANT, or NULL when it is not a valid JSON object."""
    # The parser ignores text after a value, so the payload is read as the first of exactly two elements.
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{END_MARK}"]')))
    v = F.try_variant_get(pair, "$[0]", "variant")
    ended = F.try_variant_get(pair, "$[1]", "string") == END_MARK
    return F.when(ended & F.schema_of_variant(v).startswith("OBJECT"), v)


def field(v: Column, key: str) -> Column:
    """The value of a top-level key as a VARIANT; SQL NULL when absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def json_type(v: Column, key: str) -> Column:
    """JSON type of a key's value ('STRING', 'BIGINT', 'VOID' for null, ...); NULL when absent."""
    return F.schema_of_variant(field(v, key))


def as_text(v: Column, key: str) -> Column:
    """A value as text: strings as they are, numbers as their digits; NULL for absent or null."""
    return F.try_variant_get(v, f"$.{key}", "string")


def as_amount(v: Column, key: str) -> Column:
    """A JSON number, or a string holding a decimal number, as a double."""
    typ = json_type(v, key)
    text = as_text(v, key)
    is_number = typ.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | typ.startswith("DECIMAL")
    return (
        F.when(is_number, F.try_variant_get(v, f"$.{key}", "double"))
        .when((typ == "STRING") & text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    )


def validation_errors(v: Column) -> Column:
    """Stable error codes of a parsed payload (``payload_variant``), in a fixed order; empty when valid."""
    checks = [F.when(json_type(v, k).isNull(), F.lit(f"missing_{k}")) for k in REQUIRED_KEYS]
    status_t = json_type(v, "status")
    status_ok = (status_t == "STRING") & as_text(v, "status").isin(*ORDER_STATUSES)
    checks.append(F.when(status_t.isNotNull() & ~F.coalesce(status_ok, F.lit(False)), F.lit("invalid_status")))
    items_t = json_type(v, "items")
    items = F.try_variant_get(v, "$.items", "array<variant>")
    items_ok = items_t.startswith("ARRAY") & (F.size(items) > 0)
    checks.append(F.when(items_t.isNotNull() & ~F.coalesce(items_ok, F.lit(False)), F.lit("invalid_items")))
    return F.when(v.isNull(), F.array(F.lit("invalid_json"))).otherwise(F.array_compact(F.array(*checks)))


def validate_json_orders(raw: DataFrame, payload: str = "order_payload") -> DataFrame:
    """One row per payload with ``valid``, its ``errors`` and its ``order_id`` as text.

    Each payload is parsed once into a VARIANT column; every check reads it.
    """
    parsed = raw.select(F.col(payload).alias("order_payload"), payload_variant(F.col(payload)).alias("__v"))
    checked = parsed.select("order_payload", validation_errors(F.col("__v")).alias("errors"), "__v")
    return checked.select(
        "order_payload",
        (F.size("errors") == 0).alias("valid"),
        "errors",
        as_text(F.col("__v"), "order_id").alias("order_id"),
    )


def parse_json_orders(raw: DataFrame, payload: str = "order_payload") -> DataFrame:
    """Expand valid JSON object payloads into order fields; other payloads are dropped.

    The six bronze columns are kept unchanged; repeated rows stay repeated.
    """
    v = payload_variant(F.col(payload))
    df = raw.withColumn("__v", v).where(F.col("__v").isNotNull())
    pv = F.col("__v")
    df = df.select(
        "order_payload",
        "source_system",
        "received_at",
        "_ingestion_ts",
        "_source_file",
        "_batch_id",
        as_text(pv, "order_id").alias("order_id"),
        as_text(pv, "client_id").alias("client_id"),
        to_date(as_text(pv, "order_date")).alias("order_date"),
        as_text(pv, "delivery_date").alias("delivery_date"),
        as_text(pv, "status").alias("status"),
        as_amount(pv, "total_amount").alias("total_amount"),
        as_text(pv, "currency").alias("currency"),
    )
    return df


def ingest_json_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payloads into parsed valid orders and quarantined invalid ones with their errors.

    Validation runs once; both outputs are filters of the same annotated rows.
    """
    annotated = raw.withColumn("__errors", validation_errors(payload_variant(F.col("order_payload"))))
    valid = annotated.where(F.size("__errors") == 0).drop("__errors")
    quarantine = annotated.where(F.size("__errors") > 0).withColumnRenamed("__errors", "errors")
    return parse_json_orders(valid), quarantine


WEB_ORDER_LINES = (
    "source_system STRING, order_id STRING, client_id STRING, order_date DATE, status STRING, ligne_no INT, "
    "sku STRING, quantite BIGINT, produit_id INT, prix_catalogue_ht DECIMAL(10,2), montant_catalogue_ht DECIMAL(31,2)"
)
# Shop article code of a catalogue product: the prefix and the product's number.
SKU_TEXT = r"\ARF-([0-9]+)\z"


def web_order_lines(raw: DataFrame, products: DataFrame) -> DataFrame:
    """One row per item of each valid order, with its catalogue product and value.

    An order sent several times counts once, as last landed (then by larger batch id and
    payload); orders without an id are told apart by their payload. A sku that is no text,
    a quantity that is no JSON integer and a product that the catalogue lacks are null.
    """
    v = payload_variant(F.col("order_payload"))
    valid = raw.select("source_system", "_ingestion_ts", "_batch_id", "order_payload", v.alias("v"))
    valid = valid.where(F.size(validation_errors(F.col("v"))) == 0).withColumn("order_id", as_text(F.col("v"), "order_id"))
    unnamed = F.when(F.col("order_id").isNull(), F.col("order_payload")).alias("unnamed")
    newest = valid.groupBy("source_system", "order_id", unnamed).agg(
        F.max(F.struct("_ingestion_ts", "_batch_id", "order_payload")).alias("sent")
    )
    pv, item = F.col("v"), F.col("item")
    items = newest.withColumn("v", payload_variant(F.col("sent.order_payload"))).select(
        "source_system",
        "order_id",
        as_text(pv, "client_id").alias("client_id"),
        to_date(as_text(pv, "order_date")).alias("order_date"),
        as_text(pv, "status").alias("status"),
        F.posexplode(F.try_variant_get(pv, "$.items", "array<variant>")).alias("position", "item"),
    )
    lines = items.select(
        "*",
        (F.col("position") + 1).alias("ligne_no"),
        F.when(json_type(item, "sku") == "STRING", as_text(item, "sku")).alias("sku"),
        F.when(json_type(item, "qty") == "BIGINT", F.try_variant_get(item, "$.qty", "bigint")).alias("quantite"),
    ).withColumn("number", F.regexp_extract("sku", SKU_TEXT, 1).try_cast("int"))
    prices = products.groupBy("produit_id").agg(F.min("prix_catalogue_ht").alias("prix_catalogue_ht"))
    valued = lines.join(prices, F.col("number") == F.col("produit_id"), "left")
    value = F.col("quantite").cast("decimal(20,0)") * F.col("prix_catalogue_ht")
    return conform(valued.withColumn("montant_catalogue_ht", value), WEB_ORDER_LINES)
