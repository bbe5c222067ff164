import datetime as dt
from collections import Counter
from pyspark.sql import types as T
from eventsieve.operators import expectations, profiling, routing
from eventsieve.plans.report_jobs import sample_per_group


def test_routing_is_exact(spark):
    df = spark.createDataFrame([("order",), ("Order",), (" order",), ("",), (None,), ("refund",)], "event_type string")
    routes = routing.default_routes(["order", "refund"])
    tagged = sorted((r.table_name, r.event_type) for r in routing.routed(df, routes).collect())
    assert tagged == [("silver_event_order", "order"), ("silver_event_refund", "refund")]
    left = [r.event_type for r in routing.unrouted(df, routes).collect()]
    assert sorted(left, key=lambda t: (t is None, t or "")) == ["", " order", "Order", None]


def test_null_predicates_count_as_failed(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    out = {r.rule_name: (r.passed, r.failed) for r in expectations.expectation_counts(df, {"big": "x > 1", "some": "x IS NOT NULL"}).collect()}
    assert out == {"big": (1, 2), "some": (2, 1)}


def test_duplicate_ids_against_brute_force(spark):
    rows = [("a", 1, [1, None]), ("a", 1, [1, None]), ("a", 1, [None, 1]), ("b", None, None), ("b", None, []),
            ("", 2, None), ("", 2, None), (None, 1, None), (None, 1, None), ("c", 1, None)]
    df = spark.createDataFrame(rows, "event_id string, v int, xs array<int>")
    got = {r.event_id: (r.n_rows, r.n_variants) for r in profiling.duplicate_ids(df).collect()}
    expect = {}
    for key in {r[0] for r in rows if r[0] is not None}:
        group = [repr(r) for r in rows if r[0] == key]
        if len(group) >= 2:
            expect[key] = (len(group), len(set(group)))
    assert got == expect


def test_rescued_keys(spark):
    vals = ['{"coupon":"C","version":2}', '{"coupon":null}', "{}", "", None, "not json", '{"b":1,"b":2}']
    df = spark.createDataFrame([(v,) for v in vals], "_rescued_data string")
    got = {r.rescued_key: r.n_rows for r in profiling.rescued_key_counts(df).collect()}
    assert got == {"coupon": 2, "version": 1, "b": 1}
    ex = df.filter(profiling.has_rescued_key("_rescued_data", "coupon")).select(profiling.rescued_value("_rescued_data", "coupon").alias("c"))
    assert sorted((r.c for r in ex.collect()), key=lambda c: (c is None, c or "")) == ["C", None]


def test_null_leaf_profile_against_brute_force(spark):
    schema = T.StructType.fromDDL(
        "a STRING, o STRUCT<b: STRING, items: ARRAY<STRUCT<c: STRING, d: STRUCT<e: BIGINT>, "
        "inner: ARRAY<STRUCT<f: DOUBLE>>>>>"
    )
    rows = [
        ("x", {"b": None, "items": [{"c": "1", "d": None, "inner": [{"f": 1.0}, None]}, None]}),
        (None, None),
        ("y", {"b": "b", "items": None}),
        ("z", {"b": "b", "items": [{"c": None, "d": {"e": 1}, "inner": None}]}),
    ]
    df = spark.createDataFrame(rows, schema)
    paths = ["a", "o.b", "o.items[].c", "o.items[].d.e", "o.items[].inner[].f"]
    got = {r.path: (r.n_positions, r.n_null) for r in profiling.null_leaf_profile(df, paths).collect()}
    assert got == {
        "a": (4, 1),
        "o.b": (4, 2),
        "o.items[].c": (3, 2),
        "o.items[].d.e": (3, 2),
        "o.items[].inner[].f": (2, 1),
    }


def test_sample_per_group_bounds_every_group(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(3)] + [(None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = sample_per_group(df, "g", 20).collect()
    counts = Counter(r.g for r in out)
    assert counts == {"hot": 20, "cold": 3, None: 2}
    assert all(Counter(tuple(r) for r in out)[k] <= Counter(rows)[k] for k in Counter(tuple(r) for r in out))
