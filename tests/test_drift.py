import json

import pytest
from pyspark.sql import types as T


def ddl(text):
    return T.StructType.fromDDL(text)

from eventsieve.operators import drift

CONTRACT_DDL = (
    "id STRING, source STRING, version STRING, "
    "payload STRUCT<order: STRUCT<order_id: STRING, totals: STRUCT<grand_total: DOUBLE>, "
    "products: ARRAY<STRUCT<sku: STRING, qty: BIGINT>>>>"
)


def rows_of(df):
    return {r["id"]: r.asDict(recursive=True) for r in df.collect()}


def rescued(row):
    return None if row["_rescued_data"] is None else json.loads(row["_rescued_data"])


def test_conforming_input_passes_through(spark):
    df = spark.createDataFrame([("a", "web", "1", {"order": {"order_id": "o", "totals": {"grand_total": 1.5}, "products": []}})], ddl(CONTRACT_DDL))
    out = drift.conform(df, ddl(CONTRACT_DDL))
    assert out.schema.fieldNames() == ddl(CONTRACT_DDL).fieldNames() + ["_rescued_data"]
    assert rows_of(out)["a"]["_rescued_data"] is None


def test_new_fields_rescued_per_row_and_element(spark):
    schema = T.StructType.fromDDL(
        "id STRING, coupon STRING, source STRING, version STRING, "
        "payload STRUCT<order: STRUCT<order_id: STRING, totals: STRUCT<grand_total: DOUBLE>, "
        "products: ARRAY<STRUCT<sku: STRING, qty: BIGINT, gift: BOOLEAN>>, gift_wrap: BOOLEAN>>"
    )
    data = [
        ("a", "C1", "web", "1", {"order": {"order_id": "o1", "totals": None, "products": [{"sku": "s", "qty": 1, "gift": None}, {"sku": "t", "qty": 2, "gift": True}], "gift_wrap": None}}),
        ("b", None, "web", "1", {"order": {"order_id": "o2", "totals": {"grand_total": 2.0}, "products": [None], "gift_wrap": None}}),
        ("c", None, None, None, {"order": None}),
        ("d", "C'4\"", None, None, None),
    ]
    out = rows_of(drift.conform(spark.createDataFrame(data, schema), ddl(CONTRACT_DDL)))
    assert rescued(out["a"]) == {"coupon": "C1", "payload.order.products[1].gift": True}
    assert list(json.loads(out["a"]["_rescued_data"])) == sorted(rescued(out["a"]))
    assert out["a"]["payload"]["order"]["products"][1] == {"sku": "t", "qty": 2}
    assert out["a"]["payload"]["order"]["totals"] is None
    assert out["b"]["_rescued_data"] is None
    assert out["b"]["payload"]["order"]["products"] == [None]
    assert out["c"]["payload"] == {"order": None}
    assert out["c"]["_rescued_data"] is None
    assert out["d"]["payload"] is None
    assert rescued(out["d"]) == {"coupon": "C'4\""}


def test_renamed_and_retyped_fields(spark):
    schema = T.StructType.fromDDL(
        "version BIGINT, id STRING, origin STRING, "
        "payload STRUCT<order: STRUCT<order_id: STRING, totals: STRUCT<grand_total: STRING>, "
        "products: ARRAY<STRUCT<sku: STRING, qty: BIGINT>>>>"
    )
    data = [
        (2, "a", "web", {"order": {"order_id": "o", "totals": {"grand_total": "12,50"}, "products": None}}),
        (None, "b", None, {"order": {"order_id": "o", "totals": {"grand_total": None}, "products": None}}),
    ]
    out = rows_of(drift.conform(spark.createDataFrame(data, schema), ddl(CONTRACT_DDL)))
    assert rescued(out["a"]) == {"origin": "web", "version": 2, "payload.order.totals.grand_total": "12,50"}
    assert out["a"]["source"] is None and out["a"]["version"] is None
    assert out["a"]["payload"]["order"]["totals"] == {"grand_total": None}
    assert out["b"]["_rescued_data"] is None


def test_case_change_is_a_rename(spark):
    schema = T.StructType.fromDDL("id STRING, Source STRING, version STRING")
    out = rows_of(drift.conform(spark.createDataFrame([("a", "web", "1")], schema), ddl(CONTRACT_DDL)))
    assert out["a"]["source"] is None
    assert rescued(out["a"]) == {"Source": "web"}


def test_existing_rescue_column_is_kept_under_its_key(spark):
    schema = T.StructType.fromDDL("id STRING, _rescued_data STRING")
    out = rows_of(drift.conform(spark.createDataFrame([("a", ""), ("b", None)], schema), ddl(CONTRACT_DDL)))
    assert rescued(out["a"]) == {"_rescued_data": ""}
    assert out["b"]["_rescued_data"] is None


def test_mode_none_drops_drift(spark):
    schema = T.StructType.fromDDL("id STRING, coupon STRING, version BIGINT")
    out = rows_of(drift.conform(spark.createDataFrame([("a", "C", 3)], schema), ddl(CONTRACT_DDL), mode=drift.NONE))
    assert out["a"]["_rescued_data"] is None and out["a"]["version"] is None


def test_fail_on_new_columns_raises_before_reading(spark):
    schema = T.StructType.fromDDL("id STRING, coupon STRING")
    with pytest.raises(drift.NewFieldsError, match="coupon"):
        drift.conform(spark.createDataFrame([("a", "C")], schema), ddl(CONTRACT_DDL), mode=drift.FAIL_ON_NEW_COLUMNS)
    retyped = T.StructType.fromDDL("id STRING, version BIGINT")
    out = rows_of(drift.conform(spark.createDataFrame([("a", 3)], retyped), ddl(CONTRACT_DDL), mode=drift.FAIL_ON_NEW_COLUMNS))
    assert rescued(out["a"]) == {"version": 3}


def test_diff_and_widen(spark):
    schema = T.StructType.fromDDL(
        "id STRING, coupon STRING, version BIGINT, "
        "payload STRUCT<order: STRUCT<products: ARRAY<STRUCT<sku: STRING, gift: BOOLEAN>>, totals: STRING>>"
    )
    changes = {(c.path, c.change) for c in drift.diff_schema(schema, ddl(CONTRACT_DDL))}
    assert ("coupon", "extra") in changes
    assert ("source", "missing") in changes
    assert ("version", "retyped") in changes
    assert ("payload.order.products[].gift", "extra") in changes
    assert ("payload.order.products[].qty", "missing") in changes
    assert ("payload.order.totals", "retyped") in changes
    widened = drift.widen_contract(ddl(CONTRACT_DDL), schema)
    assert widened.fieldNames()[-1] == "coupon"
    assert widened["version"].dataType == T.StringType()
    assert drift.new_field_paths(schema, widened) == []


def test_drift_below_nested_arrays(spark):
    contract = ddl("id STRING, o STRUCT<items: ARRAY<STRUCT<s: STRING, inner: ARRAY<STRUCT<a: BIGINT>>>>>")
    schema = ddl("id STRING, o STRUCT<items: ARRAY<STRUCT<s: STRING, inner: ARRAY<STRUCT<a: BIGINT, b: STRING>>, q: BIGINT>>>")
    data = [("r", {"items": [{"s": "x", "inner": [{"a": 1, "b": None}, {"a": 2, "b": "B"}], "q": 5}, None]})]
    out = rows_of(drift.conform(spark.createDataFrame(data, schema), contract))
    assert rescued(out["r"]) == {"o.items[0].inner[1].b": "B", "o.items[0].q": 5}
    assert out["r"]["o"]["items"] == [{"s": "x", "inner": [{"a": 1}, {"a": 2}]}, None]


def test_schema_diff_report_lists_every_difference(spark, sf001):
    from eventsieve.plans import drift_jobs

    got = {tuple(r) for r in drift_jobs.schema_diff_report(spark, sf001).collect()}
    assert got == {
        ("coupon_events", "coupon", "extra", "STRING", None),
        ("coupon_events", "payload.order.gift_wrap", "extra", "BOOLEAN", None),
        ("coupon_events", "payload.order.products[].gift", "extra", "BOOLEAN", None),
        ("retyped_events", "origin", "extra", "STRING", None),
        ("retyped_events", "source", "missing", None, "STRING"),
        ("retyped_events", "version", "retyped", "BIGINT", "STRING"),
        ("retyped_events", "payload.order.totals.grand_total", "retyped", "STRING", "DOUBLE"),
    }
