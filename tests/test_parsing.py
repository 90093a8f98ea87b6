"""Lenient parsing against a Python statement of the same rules, on generated text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atelier.functions.parsing import to_date, to_decimal, to_int

INT_RE = re.compile(r"^ *[+-]?[0-9]+ *$")
DEC_RE = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$")
DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")

texts = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{1,12}(\.[0-9]{0,4})? ?\Z"),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.sampled_from(["", " ", "n/a", "N/A", "12,50", "5%", "EUR 12.00", "1e3", "\t7", "5.0", "cent", "0000-00-00",
                     "2025-02-30", "2025/08/25", "2147483648", "-2147483648", "+0"]),
    st.text(max_size=8),
)


def py_int(s):
    if s is None or not INT_RE.match(s):
        return None
    v = int(s.strip())
    return v if -(2**31) <= v < 2**31 else None


def py_dec(s, p, sc):
    if s is None or not DEC_RE.match(s):
        return None
    try:
        v = Decimal(s.strip()).quantize(Decimal(1).scaleb(-sc), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** (p - sc) else None


def py_date(s):
    if s is None or not DATE_RE.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=40))
def test_lenient_casts_match_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    rows = df.select(
        "s", to_int(F.col("s")).alias("i"), to_decimal(F.col("s"), 10, 2).alias("d"), to_date(F.col("s")).alias("t")
    ).collect()
    for r in rows:
        assert r.i == py_int(r.s), r.s
        assert r.d == py_dec(r.s, 10, 2), r.s
        assert r.t == py_date(r.s), r.s


def test_exported_documents_round_trip(spark, small):
    import tempfile

    from atelier.plans.from_bronze import _lake
    from atelier.sources.documents import client_documents, write_documents

    docs = client_documents(_lake(spark, small).client_dimension)
    path = tempfile.mkdtemp(prefix="atelier-docs-") + "/clients"
    write_documents(docs, path, "type_client")
    back = spark.read.schema(
        "id STRING, client_id INT, raison_sociale STRING, categorie_abc STRING, ca_cumule_ht DECIMAL(22,2), "
        "type_client STRING"
    ).json(path).select(*docs.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, docs.collect()), key=repr)


versions = st.lists(
    st.tuples(
        st.sampled_from(["7", "07", "8", None]),
        st.integers(min_value=0, max_value=3),
        st.sampled_from(["b1", "b2", None]),
        st.sampled_from(["x", "y", None]),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(versions)
def test_newest_version_per_key_matches_a_sort(spark, rows):
    from atelier.operators.dedup import latest_per_key

    base = dt.datetime(2026, 1, 1)
    data = [(k, base + dt.timedelta(hours=h), b, v) for k, h, b, v in rows]
    df = spark.createDataFrame(data, "k STRING, _ingestion_ts TIMESTAMP, _batch_id STRING, v STRING")
    got = sorted((tuple(r) for r in latest_per_key(df, "k").collect()), key=repr)

    def desc_nulls_last(x):
        return (x is not None, x)

    want = []
    for key in {r[0] for r in data}:
        group = [r for r in data if r[0] == key]
        best = max(group, key=lambda r: (desc_nulls_last(r[1]), desc_nulls_last(r[2]), desc_nulls_last(r[3])))
        want.append(best)
    assert got == sorted(want, key=repr)
