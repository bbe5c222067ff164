"""The data path of conform, validate and route stays shuffle-free and JVM-side,
and filters reach the Parquet scan."""

from datadirs import data_root
from eventsieve.operators import routing, validation
from eventsieve.plans import retail


def physical(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_conform_validate_route_has_no_shuffle_and_no_python(spark):
    bronze = retail.bronze_rows(spark, str(data_root() / "sf0.01"))
    good, bad = validation.split_valid(bronze)
    routed = routing.routed(good, routing.default_routes())
    for df in (good, validation.quarantine(bronze), routed):
        plan = physical(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_type_filter_and_null_checks_are_pushed_to_the_scan(spark):
    bronze = retail.bronze_rows(spark, str(data_root() / "sf0.01"))
    plan = physical(routing.filter_event_type(validation.good_rows(bronze), "order"))
    assert "EqualTo(event_type,order)" in plan
    assert "IsNotNull(payload.order)" in plan


def test_rescue_reads_only_the_drifted_fields(spark):
    from eventsieve.operators import drift
    from eventsieve.sources.contract import retail_event_contract

    feed = spark.read.parquet(str(data_root() / "sf0.01" / "coupon_events.parquet"))
    bronze = drift.conform(feed, retail_event_contract())
    plan = physical(validation.good_rows(bronze).select("event_id"))
    schema = next(line for line in plan.split("\n") if line.startswith("ReadSchema"))
    assert "products:array<struct<gift:boolean>>" in schema
    assert "customer" not in schema
