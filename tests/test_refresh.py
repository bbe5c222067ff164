"""The nine-table refresh against the batch definition of each layer."""

import shutil
from collections import Counter

import pytest

from datadirs import data_root
from eventsieve.operators import drift, validation
from eventsieve.plans import retail
from eventsieve.sources.contract import BAD_TABLE, BRONZE_TABLE, GOOD_TABLE
from eventsieve.streaming.refresh import PipelineSpec, Refresh
from eventsieve.streaming.workspace import Workspace

FEEDS = retail.LANDING_FEEDS


def land(landing, feed, name=None, folder="sf0.001"):
    src = data_root() / folder / f"{feed}.parquet"
    landing.mkdir(parents=True, exist_ok=True)
    shutil.copy(src, landing / f"{name or feed}.parquet")


def rows(df):
    return Counter(tuple(r) for r in retail.summarize(df).collect())


def make(spark, tmp_path, spec=None, **kw):
    ws = Workspace.create(spark, "test", root=str(tmp_path / "ws"))
    landing = tmp_path / "landing"
    landing.mkdir()
    return Refresh(spark, ws, str(landing), spec or PipelineSpec(), **kw), landing


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_equals_batch_and_idle_rerun_adds_nothing(spark, tmp_path, folder):
    r, landing = make(spark, tmp_path)
    for f in FEEDS:
        land(landing, f, folder=folder)
    r.refresh()
    batch = retail.bronze_rows(spark, str(data_root() / folder))
    assert rows(r.table(BRONZE_TABLE)) == rows(batch)
    assert rows(r.table(GOOD_TABLE)) == rows(validation.good_rows(batch))
    bad = r.table(BAD_TABLE)
    assert bad.filter("_validation_error IS NULL").count() == 0
    assert rows(bad) == rows(validation.quarantine(batch))
    before = {x.table_name: x.row_count for x in r.row_counts().collect()}
    r.refresh()
    assert {x.table_name: x.row_count for x in r.row_counts().collect()} == before
    routed = sum(before[t] for t in r.spec.routed_tables)
    good = r.table(GOOD_TABLE)
    assert routed == good.filter(good.event_type.isin([t for t, _ in r.spec.routes])).count()
    log = r.expectation_log()
    assert log.filter("failed > 0").count() == 0
    assert {x.table_name for x in log.collect()} == {GOOD_TABLE, *r.spec.routed_tables}


def test_refreshing_one_table_leaves_the_rest(spark, tmp_path):
    r, landing = make(spark, tmp_path)
    land(landing, "landed_events")
    r.refresh()
    before = {x.table_name: x.row_count for x in r.row_counts().collect()}
    land(landing, "coupon_events")
    r.refresh([BRONZE_TABLE])
    after = {x.table_name: x.row_count for x in r.row_counts().collect()}
    assert after[BRONZE_TABLE] > before[BRONZE_TABLE]
    assert {t: n for t, n in after.items() if t != BRONZE_TABLE} == {t: n for t, n in before.items() if t != BRONZE_TABLE}


def test_crash_after_write_is_replayed_exactly_once(spark, tmp_path):
    state = {"n": 0}

    def crash_first(batch_id, n_files):
        state["n"] += 1
        if state["n"] == 2:
            raise RuntimeError("injected failure for the test")

    r, landing = make(spark, tmp_path, max_files_per_trigger=1, on_batch_written=crash_first)
    for f in FEEDS:
        land(landing, f)
    with pytest.raises(Exception):
        r.refresh([BRONZE_TABLE])
    assert r.ingest.has_pending_batch(spark)
    with pytest.raises(RuntimeError, match="interrupted"):
        r.refresh([GOOD_TABLE])
    r.refresh([BRONZE_TABLE])
    assert rows(r.table(BRONZE_TABLE)) == rows(retail.bronze_rows(spark, str(data_root() / "sf0.001")))


def test_fail_on_new_columns_writes_nothing_from_the_landing(spark, tmp_path):
    r, landing = make(spark, tmp_path, PipelineSpec(mode=drift.FAIL_ON_NEW_COLUMNS))
    land(landing, "landed_events")
    r.refresh([BRONZE_TABLE])
    n = r.table(BRONZE_TABLE).count()
    land(landing, "coupon_events")
    with pytest.raises(Exception, match="coupon"):
        r.refresh([BRONZE_TABLE])
    assert r.table(BRONZE_TABLE).count() == n


def test_add_new_columns_stops_once_then_carries_on(spark, tmp_path):
    r, landing = make(spark, tmp_path, PipelineSpec(mode=drift.ADD_NEW_COLUMNS))
    land(landing, "landed_events")
    r.refresh([BRONZE_TABLE])
    land(landing, "coupon_events")
    with pytest.raises(Exception, match="new fields"):
        r.refresh([BRONZE_TABLE])
    r.refresh([BRONZE_TABLE])
    bronze = r.table(BRONZE_TABLE)
    assert "coupon" in bronze.columns
    assert "gift_wrap" in bronze.schema["payload"].dataType["order"].dataType.fieldNames()
    coupon_rows = spark.read.parquet(str(data_root() / "sf0.001" / "coupon_events.parquet"))
    assert bronze.filter("coupon IS NOT NULL").count() == coupon_rows.filter("coupon IS NOT NULL").count()
    assert bronze.filter("_rescued_data IS NOT NULL").count() == 0
    assert bronze.count() == 550 + coupon_rows.count()


def test_partition_per_stored_type_equals_the_exact_filter(spark, tmp_path):
    from eventsieve.operators import routing
    from eventsieve.plans import stream_jobs

    r, landing = make(spark, tmp_path)
    for f in FEEDS:
        land(landing, f, folder="odd")
    r.refresh([BRONZE_TABLE, GOOD_TABLE])
    location = stream_jobs.route_by_type(r)
    good = r.table(GOOD_TABLE)
    types = [row.event_type for row in good.select("event_type").distinct().collect()]
    assert "" in types and " refund" in types and "Order" in types
    for t in types:
        view = stream_jobs.type_view(spark, location, t)
        assert rows(view) == rows(routing.filter_event_type(good, t))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(
        stream_jobs.type_view(spark, location, "order")._jdf.queryExecution(), "formatted"
    )
    assert "PartitionFilters: [isnotnull(type_key" in plan


@pytest.mark.parametrize("shared_split", [False, True])
def test_shared_route_scan_fills_the_same_routed_tables(spark, tmp_path, shared_split):
    spec = PipelineSpec(shared_route_scan=True, shared_split_scan=shared_split)
    r, landing = make(spark, tmp_path, spec)
    for f in FEEDS:
        land(landing, f, folder="odd")
    r.refresh()
    batch = retail.bronze_rows(spark, str(data_root() / "odd"))
    assert rows(r.table(GOOD_TABLE)) == rows(validation.good_rows(batch))
    assert rows(r.table(BAD_TABLE)) == rows(validation.quarantine(batch))
    good = r.table(GOOD_TABLE)
    for t, table in r.spec.routes:
        assert rows(r.table(table)) == rows(good.filter(good.event_type == t))
    before = {x.table_name: x.row_count for x in r.row_counts().collect()}
    r.refresh()
    assert {x.table_name: x.row_count for x in r.row_counts().collect()} == before
    logged = r.expectation_log().filter("table_name LIKE 'silver_event_%'")
    assert logged.filter("failed > 0").count() == 0
    per_table = {x.table_name: x.n for x in logged.filter("rule_name = 'valid_event_id'").groupBy("table_name").agg({"passed": "sum"}).withColumnRenamed("sum(passed)", "n").collect()}
    assert per_table == {t: before[t] for t in r.spec.routed_tables}
    with pytest.raises(ValueError, match="together"):
        r.refresh([r.spec.routed_tables[0]])


def test_reattached_workspace_resumes_from_its_checkpoints(spark, tmp_path):
    r, landing = make(spark, tmp_path)
    land(landing, "landed_events")
    r.refresh()
    before = {x.table_name: x.row_count for x in r.row_counts().collect()}
    # Forget the catalog entries, as a new session would; files and checkpoints stay.
    for t in r.spec.all_tables:
        spark.sql(f"DROP TABLE {r.ws.table(t)}")
    ws = Workspace.attach(spark, r.ws.root, r.ws.database)
    again = Refresh(spark, ws, str(landing), PipelineSpec())
    again.refresh()
    assert {x.table_name: x.row_count for x in again.row_counts().collect()} == before
    land(landing, "coupon_events")
    again.refresh()
    after = {x.table_name: x.row_count for x in again.row_counts().collect()}
    assert after[BRONZE_TABLE] == before[BRONZE_TABLE] + 22
