"""Validation invariants on random null patterns, against a brute-force rule."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from eventsieve.operators import validation
from eventsieve.operators.validation import DRIFT_REASON

SCHEMA_DDL = (
    "event_id STRING, event_type STRING, event_timestamp STRING, "
    "payload STRUCT<order: STRUCT<order_id: STRING>>, _rescued_data STRING"
)

text = st.one_of(st.none(), st.sampled_from(["", "x", "order", "Order", " refund"]))
payload = st.one_of(st.none(), st.just({"order": None}), st.just({"order": {"order_id": None}}), st.just({"order": {"order_id": "o"}}))
rescue = st.one_of(st.none(), st.sampled_from(["", "{}", '{"coupon":"C"}']))
rows = st.lists(st.tuples(text, text, text, payload, rescue), min_size=1, max_size=60)


def expected_reason(r):
    event_id, event_type, ts, pl, rescued = r
    if rescued is not None:
        return DRIFT_REASON
    if pl is None or pl["order"] is None:
        return "payload.order is null"
    if ts is None:
        return "event_timestamp is null"
    if event_type is None:
        return "event_type is null"
    if event_id is None:
        return "event_id is null"
    return None


def key(r):
    event_id, event_type, ts, pl, rescued = r
    return (event_id, event_type, ts, repr(pl), rescued)


def row_key(row):
    """The key of a collected Spark row, payload turned back into a dict."""
    return key((row[0], row[1], row[2], row[3].asDict(recursive=True) if row[3] else None, row[4]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_split_partitions_the_input_and_reasons_match(spark, data):
    df = spark.createDataFrame(data, T.StructType.fromDDL(SCHEMA_DDL))
    good, bad = validation.split_valid(df)
    good_rows, bad_rows = good.collect(), validation.quarantine(df).collect()
    split = Counter(row_key(r) for r in good_rows) + Counter(row_key(r) for r in bad_rows)
    assert split == Counter(key(r) for r in data)
    want_bad = Counter((key(r), expected_reason(r)) for r in data if expected_reason(r) is not None)
    got_bad = Counter((row_key(r), r[5]) for r in bad_rows)
    assert got_bad == want_bad
    assert bad.count() == len(bad_rows)
