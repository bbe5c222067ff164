"""Jobs against plain Python, table reads and the batch definition of their rows."""

import datetime as dt
import shutil
from collections import Counter

from datadirs import data_root
from eventsieve.operators import validation
from eventsieve.plans import report_jobs, retail, source_jobs, stream_jobs
from eventsieve.sources.contract import BRONZE_TABLE
from eventsieve.streaming import tables
from eventsieve.streaming.refresh import PipelineSpec, Refresh
from eventsieve.streaming.workspace import Workspace
from pyspark.sql import functions as F


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_plain_ingest_takes_each_landing_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    r = Refresh(spark, Workspace.create(spark, "test", root=str(tmp_path / "ws")), str(landing), PipelineSpec(plain_ingest=True))
    source = data_root() / "sf0.001" / "landed_events.parquet"
    landed = retail.read_table(spark, str(source.parent), "landed_events").withColumn("_rescued_data", F.lit(None).cast("string"))
    for wave in (1, 2):
        shutil.copy(source, landing / f"{wave}.parquet")
        for _ in range(2):
            r.refresh([BRONZE_TABLE])
            stored = r.table(BRONZE_TABLE)
            assert rows(retail.summarize(stored)) == Counter({row: n * wave for row, n in rows(retail.summarize(landed)).items()})
    assert tables.table_comment(spark, r.ws.table(BRONZE_TABLE)).startswith("Raw events")


def test_registered_ingest_and_sink_jobs_return_every_row(spark, sf0001):
    landed = retail.read_table(spark, sf0001, "landed_events").withColumn("_rescued_data", F.lit(None).cast("string"))
    want = rows(retail.summarize(landed))
    assert rows(stream_jobs.ingest_files(spark, sf0001)) == want
    assert rows(stream_jobs.stream_table_sink(spark, sf0001)) == want


def test_feeds_may_be_folders_of_files(spark, sf0001, tmp_path):
    for table in (retail.ROUTE_TARGETS, retail.EXPECTATION_RULES, *retail.LANDING_FEEDS):
        retail.read_table(spark, sf0001, table).repartition(2).write.parquet(retail.table_path(str(tmp_path), table))
    landed = retail.bronze_rows(spark, sf0001)
    assert rows(stream_jobs.bronze_ingest(spark, str(tmp_path))) == rows(retail.summarize(landed))
    types = retail.good_rows(landed).groupBy("event_type").count()
    assert rows(stream_jobs.route_discovered_types(spark, str(tmp_path))) == rows(types)
    conforming = retail.summarize(retail.bronze_rows(spark, sf0001, ("landed_events",)))
    assert rows(stream_jobs.ingest_files(spark, str(tmp_path))) == rows(conforming)


def test_discovered_types_of_an_empty_landing_are_none(spark, sf0001, tmp_path):
    for table in (retail.ROUTE_TARGETS, retail.EXPECTATION_RULES):
        retail.read_table(spark, sf0001, table).write.parquet(retail.table_path(str(tmp_path), table))
    for feed in retail.LANDING_FEEDS:
        retail.read_table(spark, sf0001, feed).limit(0).write.parquet(retail.table_path(str(tmp_path), feed))
    assert stream_jobs.route_discovered_types(spark, str(tmp_path)).collect() == []


def test_previews_are_rows_of_their_table(spark, sf0001):
    landed = rows(retail.summarize(retail.read_table(spark, sf0001, "landed_events"), with_rescue=False))
    shown = rows(report_jobs.preview_rows(spark, sf0001))
    assert sum(shown.values()) == 10 and not shown - landed
    orders = rows(retail.read_table(spark, sf0001, "orders"))
    shown = rows(source_jobs.table_preview(spark, sf0001))
    assert sum(shown.values()) == 5 and not shown - orders


def test_backfill_splits_the_kept_table(spark, odd):
    prior = retail.read_table(spark, odd, retail.PRIOR_BRONZE)
    want = retail.summarize(validation.with_failure_reason(prior), extra=("_validation_error",))
    assert rows(stream_jobs.revalidate_prior_bronze(spark, odd)) == rows(want)


def test_expectations_are_reported_for_every_table(spark, sf0001):
    found = stream_jobs.expectation_report_all_tables(spark, sf0001).collect()
    assert len(found) == 35 and len({row.table_name for row in found}) == 7
    assert all(row.failed == 0 for row in found) and len({(row.table_name, row.passed) for row in found}) == 7
