from pyspark.sql import types as T

from eventsieve.sources.contract import (
    contract_from_fields,
    contract_to_fields,
    load_contract_table,
    retail_event_contract,
    with_rescue_column,
)


def _leaves(dt, depth=0):
    out = []
    for f in dt.fields:
        t = f.dataType
        if isinstance(t, T.StructType):
            out += _leaves(t)
        elif isinstance(t, T.ArrayType) and isinstance(t.elementType, T.StructType):
            out += _leaves(t.elementType)
        else:
            out.append(f.name)
    return out


def test_retail_contract_shape(spark):
    c = retail_event_contract()
    assert c.fieldNames() == ["event_id", "event_timestamp", "event_type", "payload", "source", "version"]
    assert len(_leaves(c)) == 91
    assert with_rescue_column(c).fieldNames()[-1] == "_rescued_data"


def test_field_table_round_trip(spark):
    c = retail_event_contract()
    rows = contract_to_fields(c)
    assert contract_from_fields((p, t) for p, t, _ in rows) == c
    depths = {p: d for p, _, d in rows}
    assert depths["payload.order.shipments[].packages[].weight_kg"] == 2
    assert depths["payload.order.products[].sku"] == 1


def test_contract_table_versions(spark, sf0001):
    fields = spark.read.parquet(f"{sf0001}/contract_fields.parquet")
    assert load_contract_table(fields, max_version=1) == retail_event_contract()
    v2 = load_contract_table(fields, max_version=2)
    assert v2.fieldNames()[-1] == "coupon"
