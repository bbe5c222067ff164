from pyspark.sql import types as T


def ddl(text):
    return T.StructType.fromDDL(text)

from eventsieve.operators import validation
from eventsieve.operators.validation import DRIFT_REASON, ValidationRules

SCHEMA_DDL = (
    "event_id STRING, event_type STRING, event_timestamp STRING, "
    "payload STRUCT<order: STRUCT<order_id: STRING>>, source STRING, version STRING, _rescued_data STRING"
)
ORDER = {"order": {"order_id": "o"}}


def check(spark, rows, rules=ValidationRules(), schema=None):
    df = spark.createDataFrame(rows, schema or ddl(SCHEMA_DDL))
    out = df.select(validation.validity_flag(df, rules).alias("ok"), validation.failure_reason(df, rules).alias("why"))
    return [(r.ok, r.why) for r in out.collect()]


def test_reasons_follow_the_last_failing_check(spark):
    rows = [
        ("e", "order", "t", ORDER, "web", "1", None),
        ("", "order", "not a date", {"order": {"order_id": None}}, None, None, None),
        (None, "order", "t", ORDER, "web", "1", None),
        (None, "order", None, ORDER, "web", "1", None),
        ("e", None, "t", ORDER, "web", "1", None),
        ("e", "order", "t", None, "web", "1", None),
        ("e", "order", "t", {"order": None}, "web", "1", None),
        ("e", "order", "t", None, "web", "1", "{}"),
        ("e", "order", "t", ORDER, "web", "1", ""),
    ]
    assert check(spark, rows) == [
        (True, None),
        (True, None),
        (False, "event_id is null"),
        (False, "event_timestamp is null"),
        (False, "event_type is null"),
        (False, "payload.order is null"),
        (False, "payload.order is null"),
        (False, DRIFT_REASON),
        (False, DRIFT_REASON),
    ]


def test_missing_names_fail_every_row_at_lowest_precedence(spark):
    schema = T.StructType.fromDDL("EVENT_ID STRING, event_type STRING, payload STRUCT<order: STRING>")
    rules = ValidationRules.of(required_columns=("event_id", "event_type"), required_paths=("payload.coupon",))
    rows = [("x", "order", {"order": "o"}), ("x", None, {"order": "o"})]
    assert check(spark, rows, rules, schema) == [
        (False, "payload.coupon is missing"),
        (False, "event_type is null"),
    ]


def test_empty_rules_check_nothing_and_no_rescue_column_skips_drift(spark):
    schema = T.StructType.fromDDL("event_id STRING")
    assert check(spark, [(None,)], ValidationRules.of(), schema) == [(True, None)]
    assert check(spark, [("e",)], ValidationRules.of(required_columns=("event_id",), rescue_column="_rescued_data"), schema) == [(True, None)]


def test_split_keeps_columns_and_partitions_input(spark):
    schema = T.StructType(ddl(SCHEMA_DDL).fields + [T.StructField("_is_valid", T.StringType())])
    rows = [("e", "order", "t", ORDER, "web", "1", None, "mine"), (None, "order", "t", ORDER, "web", "1", None, "mine")] * 2
    df = spark.createDataFrame(rows, schema)
    good, bad = validation.split_valid(df)
    assert good.columns == df.columns and bad.columns == df.columns
    assert good.count() == 2 and bad.count() == 2
    assert {r._is_valid for r in good.collect()} == {"mine"}
    q = validation.quarantine(df)
    assert q.columns == df.columns + ["_validation_error"]
    assert {r._validation_error for r in q.collect()} == {"event_id is null"}
