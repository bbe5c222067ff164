"""Streaming jobs: refresh the nine tables from a landing folder and report.

The landing here is the data folder itself: the three feeds, each a file or a
folder of files, are picked out of it by name, so nothing is copied.  Every job
works in a fresh workspace (tables plus checkpoints) under the cluster's
shared checkpoint folder and returns a batch read of what the streams wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.eventtime import parse_event_instant, parse_event_time
from eventsieve.operators import expectations as expect
from eventsieve.operators import routing
from eventsieve.operators.drift import RESCUE
from eventsieve.plans import retail
from eventsieve.sources.contract import BAD_TABLE, BRONZE_TABLE, GOOD_TABLE, retail_event_contract
from eventsieve.streaming import tables
from eventsieve.streaming.ingest import DEFAULT_MAX_FILES_PER_TRIGGER
from eventsieve.streaming.refresh import PipelineSpec, Refresh, fsutil_mkdirs
from eventsieve.streaming.workspace import Workspace


def retail_spec(spark: SparkSession, data_dir: str, mode: str = RESCUE, plain: bool = False) -> PipelineSpec:
    """The retail pipeline: routes and expectations from their config tables."""
    rules = retail.expectation_rules(spark, data_dir)
    routes = retail.route_targets(spark, data_dir)
    exp = {t: retail.rules_for(rules, t) for t in {r[1] for r in rules}}
    return PipelineSpec(routes=routes, expectations=exp, mode=mode, plain_ingest=plain)


def build_refresh(
    spark: SparkSession, data_dir: str, label: str, feeds=retail.LANDING_FEEDS, **kwargs
) -> Refresh:
    ws = Workspace.create(spark, label)
    return Refresh(spark, ws, retail.feed_landing(data_dir, feeds), retail_spec(spark, data_dir), **kwargs)


def refreshed(spark: SparkSession, data_dir: str, label: str) -> Refresh:
    r = build_refresh(spark, data_dir, label)
    r.refresh()
    return r


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conforming files streamed into the raw table by the file source."""
    ws = Workspace.create(spark, "ingest_files")
    spec = PipelineSpec(plain_ingest=True)
    r = Refresh(spark, ws, retail.feed_landing(data_dir, ("landed_events",)), spec)
    r.refresh([BRONZE_TABLE])
    return retail.summarize(r.table(BRONZE_TABLE))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three feeds ingested with drift rescued into the raw table."""
    r = build_refresh(spark, data_dir, "bronze_ingest")
    r.refresh([BRONZE_TABLE])
    return retail.summarize(r.table(BRONZE_TABLE))


def good_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table's valid rows streamed into silver_good_records, with the
    table's expectations counted per micro-batch."""
    r = build_refresh(spark, data_dir, "good_records")
    r.refresh([BRONZE_TABLE, GOOD_TABLE])
    return retail.summarize(r.table(GOOD_TABLE))


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table's invalid rows streamed into silver_bad_records, each with
    its rejection reason."""
    r = build_refresh(spark, data_dir, "quarantine_records")
    r.refresh([BRONZE_TABLE, BAD_TABLE])
    return retail.summarize(r.table(BAD_TABLE), extra=("_validation_error",))


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All routed tables, each row tagged with its table name.

    The routed tables are filled together by one query over the good table
    (a shared scan), so the good table is read once for all routes."""
    r = build_refresh(spark, data_dir, "route_events")
    r.spec.shared_route_scan = True
    r.refresh([BRONZE_TABLE, GOOD_TABLE, *r.spec.routed_tables])
    frames = [retail.summarize(r.table(t)).select(F.lit(t).alias("table_name"), "*") for t in r.spec.routed_tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def route_one(spark: SparkSession, data_dir: str, event_type: str) -> DataFrame:
    """Good rows of exactly ``event_type`` streamed into silver_event_<type>."""
    r = build_refresh(spark, data_dir, f"route_{event_type}")
    table = routing.routed_table_name(event_type)
    if table not in r.spec.routed_tables:
        r.spec.routes = [*r.spec.routes, (event_type, table)]
    r.refresh([BRONZE_TABLE, GOOD_TABLE, table])
    return retail.summarize(r.table(table))


def route_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows of type 'order' exactly, in silver_event_order."""
    return route_one(spark, data_dir, "order")


def route_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows of type 'purchase' exactly, in silver_event_purchase."""
    return route_one(spark, data_dir, "purchase")


def route_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows of type 'refund' exactly, in silver_event_refund."""
    return route_one(spark, data_dir, "refund")


def route_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows of type 'product' exactly, in silver_event_product."""
    return route_one(spark, data_dir, "product")


def route_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows of type 'shipment' exactly, in silver_event_shipment."""
    return route_one(spark, data_dir, "shipment")


def route_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows of type 'return' exactly, in silver_event_return."""
    return route_one(spark, data_dir, "return")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the nine tables after a refresh and an idle rerun."""
    r = refreshed(spark, data_dir, "incremental_refresh")
    r.refresh()
    return r.row_counts()


def reconcile(r: Refresh) -> DataFrame:
    """Invariants tying the nine tables together: nothing lost, nothing added.

    Every table is counted once (the good table once per stored type); the
    counts are tagged with the check they feed and the side of it, and one
    small aggregation lines the sides up.
    """
    cnt = F.count(F.lit(1)).cast("bigint")
    routes = list(r.spec.routes)
    types = [t for t, _ in routes]

    def tagged(df: DataFrame, check: F.Column, side: str) -> DataFrame:
        return df.select(check.alias("check_name"), F.lit(side).alias("side"), F.col("n"))

    def total(df: DataFrame) -> DataFrame:
        return df.agg(cnt.alias("n"))

    good_by_type = r.table(GOOD_TABLE).groupBy("event_type").agg(cnt.alias("n"))
    routed_type = F.coalesce(F.col("event_type").isin(types), F.lit(False))
    parts = [
        tagged(total(r.table(BRONZE_TABLE)), F.lit("raw=good+bad"), "l"),
        tagged(total(r.table(GOOD_TABLE)), F.lit("raw=good+bad"), "r"),
        tagged(total(r.table(BAD_TABLE)), F.lit("raw=good+bad"), "r"),
        tagged(good_by_type, F.lit("good=routed+unrouted"), "l"),
        tagged(good_by_type.filter(~routed_type), F.lit("good=routed+unrouted"), "r"),
        tagged(good_by_type.filter(routed_type), F.concat(F.lit("route_"), F.col("event_type")), "l"),
    ]
    for t, table in routes:
        n = total(r.table(table))
        parts.append(tagged(n, F.lit("good=routed+unrouted"), "r"))
        parts.append(tagged(n, F.lit(f"route_{t}"), "r"))
    # Every check gets a row even when one of its sides has no rows at all.
    names = ["raw=good+bad", "good=routed+unrouted", *[f"route_{t}" for t in types]]
    parts.append(r.spark.createDataFrame([(c, "l", 0) for c in names], "check_name string, side string, n bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    summed = out.groupBy("check_name").agg(
        F.sum(F.when(F.col("side") == "l", F.col("n")).otherwise(0)).cast("bigint").alias("left_count"),
        F.sum(F.when(F.col("side") == "r", F.col("n")).otherwise(0)).cast("bigint").alias("right_count"),
    )
    return summed.withColumn("ok", F.col("left_count") == F.col("right_count"))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a refresh, the checks that nothing was lost or added between layers."""
    return reconcile(refreshed(spark, data_dir, "reconcile_layers"))


def expectation_report(r: Refresh, rules: list[tuple[int, str, str, str]]) -> DataFrame:
    """Pass and fail counts of each configured rule on its table, in batch."""
    frames = []
    for table in sorted({t for _, t, _, _ in rules}):
        table_rules = [(rid, name, pred) for rid, t, name, pred in rules if t == table]
        counts = expect.expectation_counts(r.table(table), {name: pred for _, name, pred in table_rules})
        ids = spark_ids(r.spark, table_rules)
        frames.append(
            counts.join(F.broadcast(ids), "rule_name").select(
                "rule_id", F.lit(table).alias("table_name"), "rule_name", "passed", "failed"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def spark_ids(spark: SparkSession, table_rules) -> DataFrame:
    return spark.createDataFrame([(rid, name) for rid, name, _ in table_rules], "rule_id bigint, rule_name string")


def expectation_report_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a refresh, every configured expectation counted on its table."""
    r = refreshed(spark, data_dir, "expectation_report")
    return expectation_report(r, retail.expectation_rules(spark, data_dir))


def expectation_metrics_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expectation log: counts per table, micro-batch and rule."""
    r = build_refresh(spark, data_dir, "expectation_metrics")
    r.refresh()
    return r.expectation_log()


def stream_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stream persisted as a named, commented table, read back in batch."""
    ws = Workspace.create(spark, "stream_table_sink")
    contract = retail_event_contract()
    landing = retail.feed_landing(data_dir, ("landed_events",))
    r = Refresh(spark, ws, landing, PipelineSpec(contract=contract, plain_ingest=True))
    r.refresh([BRONZE_TABLE])
    comment = tables.table_comment(spark, ws.table(BRONZE_TABLE))
    if not comment:
        raise RuntimeError("the sink table lost its comment")
    return retail.summarize(r.table(BRONZE_TABLE))


def type_key(event_type: F.Column) -> F.Column:
    """Partition value for a stored type: hex of its UTF-8 bytes behind a 't',
    so '', ' refund' and '007' stay distinct and no value is re-typed."""
    return F.concat(F.lit("t"), F.hex(F.encode(event_type, "UTF-8")))


def route_by_type(r: Refresh, name: str = "silver_event_by_type") -> str:
    """Stream the good table into one table partitioned by stored type (types
    first seen at run time get their own partition); returns its location."""
    good = tables.stream_table(r.spark, r.ws.table(GOOD_TABLE), r._downstream_batch_files())
    location = r.ws.table_location(name)
    q = (
        good.withColumn("type_key", type_key(F.col("event_type")))
        .writeStream.format("parquet")
        .option("checkpointLocation", r.ws.checkpoint(name))
        .partitionBy("type_key")
        .trigger(availableNow=True)
        .start(location)
    )
    q.awaitTermination()
    return location


def type_view(spark: SparkSession, location: str, event_type: str) -> DataFrame:
    """One stored type's rows from the partitioned table; the partition filter
    prunes the scan to that type's folder."""
    key = "t" + event_type.encode("utf-8").hex().upper()
    return spark.read.parquet(location).filter(F.col("type_key") == F.lit(key)).drop("type_key")


def route_discovered_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows routed by their stored type into one partitioned table; rows
    per partition (stored type)."""
    r = build_refresh(spark, data_dir, "route_discovered")
    r.refresh([BRONZE_TABLE, GOOD_TABLE])
    location = route_by_type(r)
    fsutil_mkdirs(spark, location)
    routed = spark.read.schema(r.table_schema(GOOD_TABLE)).parquet(location)
    return routed.groupBy("event_type").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def _hourly(good: DataFrame) -> DataFrame:
    return good.select(parse_event_time(F.col("event_timestamp")).alias("event_time"), "event_type").filter(
        F.col("event_time").isNotNull()
    )


def _keep_changed_counts(counts: DataFrame, r: Refresh, table: str) -> DataFrame:
    """Run a streaming count to its end.  Each micro-batch writes only the groups
    it changed, into its own folder, replaced on a replay; counts only grow, so
    a group's largest one is its newest."""
    location = r.ws.table_location(table)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{location}/batch_id={batch_id}")

    counts.writeStream.outputMode("update").foreachBatch(write_changes).option(
        "checkpointLocation", r.ws.checkpoint(table)
    ).trigger(availableNow=True).start().awaitTermination()
    fsutil_mkdirs(r.spark, location)
    changes = r.spark.read.schema("window_start timestamp_ntz, event_type string, n_rows bigint").parquet(location)
    return changes.groupBy("window_start", "event_type").agg(F.max("n_rows").alias("n_rows"))


def hourly_type_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental count of good events per event hour and stored type."""
    r = build_refresh(spark, data_dir, "hourly_counts")
    r.refresh([BRONZE_TABLE, GOOD_TABLE])
    good = tables.stream_table(spark, r.ws.table(GOOD_TABLE), DEFAULT_MAX_FILES_PER_TRIGGER)
    counts = (
        _hourly(good)
        .groupBy(F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz").alias("window_start"), "event_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )
    return _keep_changed_counts(counts, r, "hourly_type_counts")


# How late an event may arrive, behind the latest event time seen, and still
# be counted in its hour.
LATENESS = "6 hours"


def watermarked_type_counts(spark: SparkSession, data_dir: str, files_per_wave: int = 1) -> DataFrame:
    """Hourly good-event counts per type, without events that arrive more than
    :data:`LATENESS` behind the latest event time of earlier landing waves.

    A wave is a micro-batch of ``files_per_wave`` files.  Producers here land one
    large file at a time; where many small ones land together, take more.  Hours
    still open at the end are reported with what they have so far.
    """
    r = build_refresh(spark, data_dir, "watermarked_counts", max_files_per_trigger=files_per_wave)
    r.refresh([BRONZE_TABLE, GOOD_TABLE])
    good = tables.stream_table(spark, r.ws.table(GOOD_TABLE), files_per_wave)
    timed = good.select(
        parse_event_instant(F.col("event_timestamp")).alias("event_instant"),
        F.date_trunc("hour", parse_event_time(F.col("event_timestamp"))).cast("timestamp_ntz").alias("window_start"),
        "event_type",
    ).filter(F.col("event_instant").isNotNull())
    # The hour of the instant (in UTC) and the hour of the text are the same
    # hour, so grouping by both keeps one group per hour and type.
    counts = (
        timed.withWatermark("event_instant", LATENESS)
        .groupBy(F.window("event_instant", "1 hour"), "window_start", "event_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .select("window_start", "event_type", "n_rows")
    )
    return _keep_changed_counts(counts, r, "watermarked_type_counts")


def revalidate_prior_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-off backfill: split a kept raw table into the good and bad tables."""
    from eventsieve.operators import validation

    ws = Workspace.create(spark, "revalidate_prior")
    prior = retail.read_table(spark, data_dir, retail.PRIOR_BRONZE)
    good, _ = validation.split_valid(prior)
    bad = validation.quarantine(prior)
    good.write.mode("append").format("parquet").option("path", ws.table_location(GOOD_TABLE)).saveAsTable(
        ws.table(GOOD_TABLE).replace("`", "")
    )
    bad.write.mode("append").format("parquet").option("path", ws.table_location(BAD_TABLE)).saveAsTable(
        ws.table(BAD_TABLE).replace("`", "")
    )
    g = retail.summarize(spark.read.table(ws.table(GOOD_TABLE))).withColumn("_validation_error", F.lit(None).cast("string"))
    b = retail.summarize(spark.read.table(ws.table(BAD_TABLE)), extra=("_validation_error",))
    return g.unionByName(b)
