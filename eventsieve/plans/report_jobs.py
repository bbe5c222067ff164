"""Data-quality and routing reports over the pipeline's layers.

Every report reads whole tables and is a short chain of filters, projections
and aggregations.  Aggregations combine map-side before their shuffle, so a
hot key (the guest customer, a common event id) never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventsieve.functions.eventtime import event_day, parse_event_time
from eventsieve.operators import expectations, profiling, routing, validation
from eventsieve.operators.validation import REASON_COLUMN
from eventsieve.plans import retail
from eventsieve.sources.contract import DEFAULT_EXPECTATIONS, load_contract_table

_BIG = "bigint"


def _count() -> F.Column:
    return F.count(F.lit(1)).cast(_BIG)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per landing table, repeats and NULL-laden rows included."""
    frames = [
        retail.read_table(spark, data_dir, t).agg(_count().alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in (*retail.LANDING_FEEDS, retail.PRIOR_BRONZE)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the conforming feed, in no defined order."""
    return retail.summarize(retail.read_table(spark, data_dir, "landed_events"), with_rescue=False).limit(n)


def expectations_on_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass and fail counts of the five default expectations on the raw rows."""
    return expectations.expectation_counts(retail.bronze_rows(spark, data_dir), DEFAULT_EXPECTATIONS)


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, good and bad rows per event day (NULL day for unreadable times)."""
    bronze = retail.bronze_rows(spark, data_dir)
    ok = validation.validity_flag(bronze)
    per_day = bronze.select(event_day(F.col("event_timestamp")).alias("event_day"), ok.alias("ok")).groupBy(
        "event_day"
    ).agg(_count().alias("n_rows"), F.count_if("ok").cast(_BIG).alias("n_good"))
    return per_day.select(
        "event_day",
        "n_rows",
        "n_good",
        (F.col("n_rows") - F.col("n_good")).alias("n_bad"),
        ((F.col("n_rows") - F.col("n_good")) / F.col("n_rows")).alias("bad_share"),
    )


def bad_rate_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and quarantined rows per (source, version) as stored."""
    bronze = retail.bronze_rows(spark, data_dir)
    ok = validation.validity_flag(bronze)
    grouped = bronze.select("source", "version", ok.alias("ok")).groupBy("source", "version").agg(
        _count().alias("n_rows"), F.count_if(~F.col("ok")).cast(_BIG).alias("n_bad")
    )
    return grouped.withColumn("bad_share", F.col("n_bad") / F.col("n_rows"))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids on two or more raw rows, with how many distinct row variants."""
    return profiling.duplicate_ids(retail.bronze_rows(spark, data_dir), "event_id")


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored event table: rows, distinct rows and exact copies."""
    frames = []
    for t in (*retail.LANDING_FEEDS, retail.PRIOR_BRONZE):
        counts = profiling.row_and_distinct_counts(retail.read_table(spark, data_dir, t))
        frames.append(
            counts.select(
                F.lit(t).alias("table_name"),
                "n_rows",
                "n_distinct",
                (F.col("n_rows") - F.col("n_distinct")).alias("n_copies"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per (reason, stored event type)."""
    bad = validation.quarantine(retail.bronze_rows(spark, data_dir))
    return bad.groupBy(REASON_COLUMN, "event_type").agg(_count().alias("n_rows"))


def sample_per_group(df: DataFrame, group: str, k: int, salt_buckets: int = 0) -> DataFrame:
    """Up to ``k`` rows per value of ``group``, which ones unspecified.

    Two rounds keep every task bounded even when one group holds most rows:
    first at most ``k`` rows per (group, salt), where the salt spreads a hot
    group over many tasks, then at most ``k`` per group among those few.
    """
    buckets = salt_buckets or max(1, df.sparkSession.sparkContext.defaultParallelism)
    hashed = df.withColumn("_h", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    salted = hashed.withColumn("_salt", F.pmod(F.col("_h"), F.lit(buckets)))
    first = salted.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(group, "_salt").orderBy("_h"))
    ).filter(F.col("_rn") <= k)
    second = first.withColumn(
        "_rn2", F.row_number().over(Window.partitionBy(group).orderBy("_salt", "_rn"))
    ).filter(F.col("_rn2") <= k)
    return second.drop("_h", "_salt", "_rn", "_rn2")


def sample_quarantine_by_reason(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Up to ``k`` quarantined rows per rejection reason for inspection."""
    bad = validation.quarantine(retail.bronze_rows(spark, data_dir))
    slim = bad.select("event_id", "event_type", "event_timestamp", REASON_COLUMN)
    return sample_per_group(slim, REASON_COLUMN, k)


def _good(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.good_rows(retail.bronze_rows(spark, data_dir))


def unrouted_good_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows whose stored type has no route, counted per type."""
    routes = retail.route_targets(spark, data_dir)
    return routing.unrouted(_good(spark, data_dir), routes).groupBy("event_type").agg(_count().alias("n_rows"))


def _trimmed_lower(c: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def event_type_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows lost to routing only by case or surrounding white space."""
    routes = retail.route_targets(spark, data_dir)
    types = [t for t, _ in routes]
    good = routing.unrouted(_good(spark, data_dir), routes)
    norm = _trimmed_lower(F.col("event_type"))
    mapped = None
    for t in types:
        mapped = F.when(norm == F.lit(t), F.lit(t)) if mapped is None else mapped.when(norm == F.lit(t), F.lit(t))
    return (
        good.select("event_type", mapped.alias("normalized"))
        .filter(F.col("normalized").isNotNull())
        .groupBy("event_type", "normalized")
        .agg(_count().alias("n_rows"))
    )


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.routed(_good(spark, data_dir), routing.default_routes())


def routed_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed rows and distinct event ids per (type, event day)."""
    routed = _routed(spark, data_dir).select("event_type", event_day(F.col("event_timestamp")).alias("event_day"), "event_id")
    return routed.groupBy("event_type", "event_day").agg(
        _count().alias("n_rows"), F.count_distinct("event_id").cast(_BIG).alias("n_ids")
    )


def customer_routed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed rows and grand-total sum per (customer, type)."""
    routed = _routed(spark, data_dir)
    order = F.col("payload").getField("order")
    return (
        routed.select(
            order.getField("customer").getField("customer_id").alias("customer_id"),
            "event_type",
            order.getField("totals").getField("grand_total").alias("grand_total"),
        )
        .groupBy("customer_id", "event_type")
        .agg(_count().alias("n_rows"), F.sum("grand_total").alias("grand_total_sum"))
    )


# Relative standard deviation asked of the HyperLogLog++ sketches; the
# reports promise estimates within 5%, several deviations away.
APPROX_RSD = 0.01


def approx_distinct_events_by_type_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct event ids per (routed type, event day)."""
    routed = _routed(spark, data_dir).select("event_type", event_day(F.col("event_timestamp")).alias("event_day"), "event_id")
    return routed.groupBy("event_type", "event_day").agg(
        F.approx_count_distinct("event_id", APPROX_RSD).cast("double").alias("approx_ids")
    )


def approx_distinct_customers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per routed type."""
    routed = _routed(spark, data_dir)
    cust = F.col("payload").getField("order").getField("customer").getField("customer_id")
    return routed.groupBy("event_type").agg(F.approx_count_distinct(cust, APPROX_RSD).cast("double").alias("approx_customers"))


def null_leaf_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each version-1 contract leaf is NULL in good events."""
    fields = retail.read_table(spark, data_dir, retail.CONTRACT_FIELDS)
    load_contract_table(fields, max_version=1)  # validates the field table
    leaf_rows = (
        fields.filter((F.col("since_version") == 1) & ~F.col("data_type").isin("STRUCT", "ARRAY<STRUCT>"))
        .orderBy("field_id")
        .select("path")
        .collect()
    )
    return profiling.null_leaf_profile(_good(spark, data_dir), [r.path for r in leaf_rows])


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every landed event ended up: per outcome (routed table, good but
    unrouted, or quarantined) and detail (type or reason), how many rows."""
    bronze = retail.bronze_rows(spark, data_dir)
    routes = retail.route_targets(spark, data_dir)
    ok = validation.validity_flag(bronze)
    reason = validation.failure_reason(bronze)
    target = routing.route_name(routes)
    outcome = F.when(~ok, F.lit(retail.BAD_TABLE)).when(target.isNotNull(), target).otherwise(F.lit("unrouted"))
    detail = F.when(~ok, reason).otherwise(F.col("event_type"))
    return bronze.select(outcome.alias("outcome"), detail.alias("detail")).groupBy("outcome", "detail").agg(
        _count().alias("n_rows")
    )


def filter_events_of_type(spark: SparkSession, data_dir: str, event_type: str) -> DataFrame:
    """Good raw rows whose stored type equals ``event_type`` exactly."""
    return retail.summarize(routing.filter_event_type(_good(spark, data_dir), event_type))


def filter_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good raw rows of type 'order' exactly ('Order' and ' order' are out)."""
    return filter_events_of_type(spark, data_dir, "order")


def email_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer email as an identity rule would compare it (white space
    trimmed, lower-cased), how many spellings, customers and good events carry
    it; emails with several spellings or customers are the cost of such a rule."""
    order = F.col("payload").getField("order")
    email = order.getField("customer").getField("email")
    good = _good(spark, data_dir).select(
        email.alias("email"), order.getField("customer").getField("customer_id").alias("customer_id")
    ).filter(F.col("email").isNotNull())
    return (
        good.withColumn("normalized_email", _trimmed_lower(F.col("email")))
        .groupBy("normalized_email")
        .agg(
            F.count_distinct("email").cast(_BIG).alias("n_spellings"),
            F.count_distinct("customer_id").cast(_BIG).alias("n_customers"),
            _count().alias("n_rows"),
        )
    )


def order_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, its events over event time, and which refunds and returns
    nothing before them explains.

    A refund needs a purchase, and a return a shipment, at the same time or
    earlier.  Equal events are one row with their count; events at the same time
    share a position; events without a readable time have none.
    """
    order = F.col("payload").getField("order")
    events = _good(spark, data_dir).select(
        order.getField("order_id").alias("order_id"),
        parse_event_time(F.col("event_timestamp")).alias("event_time"),
        "event_id",
        "event_type",
        order.getField("status").alias("status"),
    )
    events = events.filter(F.col("order_id").isNotNull()).groupBy(*events.columns).agg(_count().alias("n_rows"))
    over_time = Window.partitionBy("order_id").orderBy(F.col("event_time").asc_nulls_last())
    kind = _trimmed_lower(F.col("event_type"))
    whole = Window.partitionBy("order_id")
    first = {cause: F.min(F.when(kind == cause, F.col("event_time"))).over(whole) for cause in ("purchase", "shipment")}
    unexplained = [
        (kind == effect) & (first[cause].isNull() | (first[cause] > F.col("event_time")))
        for effect, cause in (("refund", "purchase"), ("return", "shipment"))
    ]
    timed = F.col("event_time").isNotNull()
    return events.select(
        "order_id",
        F.when(timed, F.rank().over(over_time)).cast(_BIG).alias("position"),
        "event_time",
        "event_id",
        "event_type",
        "status",
        "n_rows",
        F.coalesce(timed & (unexplained[0] | unexplained[1]), F.lit(False)).alias("contradicts"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, how many rows landed, and how many of them more than 24
    hours after their event time; rows without a readable time are one group."""
    stamped = retail.read_table(spark, data_dir, retail.STAMPED_EVENTS)
    time = parse_event_time(F.col("event_timestamp"))
    late = F.col("landed_at") > time + F.expr("INTERVAL 24 HOURS")
    return stamped.groupBy(F.to_date(time).alias("event_day")).agg(
        _count().alias("n_rows"), F.count_if(late).cast(_BIG).alias("n_late")
    )
