"""JSON order validation and parsing against a per-payload Python statement of the same rules."""

import json
import re

import pytest

from atelier.functions.json_orders import ORDER_STATUSES, REQUIRED_KEYS, ingest_json_orders
from atelier.plans import from_bronze

DECIMAL_TEXT = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$")


class Repeated(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Repeated()
    return dict(pairs)


def load(payload):
    if payload is None:
        return None
    try:
        obj = json.loads(payload, object_pairs_hook=_no_repeats, parse_constant=lambda c: float(c))
    except (ValueError, Repeated):
        return None
    return obj if isinstance(obj, dict) else None


def expected_errors(payload):
    obj = load(payload)
    if obj is None:
        return ["invalid_json"]
    errors = [f"missing_{k}" for k in REQUIRED_KEYS if k not in obj]
    if "status" in obj and not (isinstance(obj["status"], str) and obj["status"] in ORDER_STATUSES):
        errors.append("invalid_status")
    if "items" in obj and not (isinstance(obj["items"], list) and len(obj["items"]) > 0):
        errors.append("invalid_items")
    return errors


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, str)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def amount(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL_TEXT.match(v):
        return float(v.strip())
    return None


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    import os

    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    return path


def test_validation_matches_per_payload_rules(spark, folder):
    rows = from_bronze.validate_json_orders(spark, folder).collect()
    assert rows
    for r in rows:
        want = expected_errors(r.order_payload)
        assert r.errors == want, r.order_payload
        assert r.valid == (want == [])
        obj = load(r.order_payload)
        if obj is not None and isinstance(obj.get("order_id"), (int, str)) and not isinstance(obj.get("order_id"), bool):
            assert r.order_id == str(obj["order_id"])


def test_parsing_matches_per_payload_rules(spark, folder):
    raw = from_bronze._lake(spark, folder).raw("raw_json_orders").collect()
    got = from_bronze.parse_json_orders(spark, folder).collect()
    kept = [r for r in raw if load(r.order_payload) is not None]
    assert len(got) == len(kept)
    want = sorted((r.order_payload, r._batch_id) for r in kept)
    assert sorted((r.order_payload, r._batch_id) for r in got) == want
    for r in got:
        obj = load(r.order_payload)
        assert r.client_id == (text(obj.get("client_id")) if not isinstance(obj.get("client_id"), (dict, list)) else r.client_id)
        assert r.status == (text(obj.get("status")) if not isinstance(obj.get("status"), (dict, list)) else r.status)
        a = amount(obj.get("total_amount"))
        assert (r.total_amount is None and a is None) or abs(r.total_amount - a) < 1e-9


def test_ingest_splits_every_row_once(spark, folder):
    raw = from_bronze._lake(spark, folder).raw("raw_json_orders")
    parsed, quarantine = ingest_json_orders(raw)
    assert parsed.count() + quarantine.count() == raw.count()
    assert quarantine.where("size(errors) = 0").count() == 0
