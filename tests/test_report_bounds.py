"""Reports whose output is open or estimated, checked against exact counts."""

from collections import Counter

from pyspark.sql import functions as F

from datadirs import data_root
from eventsieve.operators import routing, validation
from eventsieve.plans import report_jobs, retail


def test_sample_per_reason_is_bounded_and_drawn_from_the_quarantine(spark):
    folder = str(data_root() / "odd")
    bad = validation.quarantine(retail.bronze_rows(spark, folder))
    pool = Counter(tuple(r) for r in bad.select("event_id", "event_type", "event_timestamp", "_validation_error").collect())
    sample = [tuple(r) for r in report_jobs.sample_quarantine_by_reason(spark, folder).collect()]
    per_reason = Counter(r[3] for r in sample)
    available = Counter(r[3] for r in pool.elements())
    assert per_reason == {reason: min(20, n) for reason, n in available.items()}
    assert all(n <= pool[row] for row, n in Counter(sample).items())


def test_approximate_distinct_counts_are_within_five_percent(spark):
    folder = str(data_root() / "sf0.01")
    routed = routing.routed(validation.good_rows(retail.bronze_rows(spark, folder)), routing.default_routes())
    cust = F.col("payload.order.customer.customer_id")
    exact = {r.event_type: r.n for r in routed.groupBy("event_type").agg(F.count_distinct(cust).alias("n")).collect()}
    approx = {r.event_type: r.approx_customers for r in report_jobs.approx_distinct_customers_by_type(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[t] - exact[t]) <= 0.05 * exact[t] for t in exact)
    day = retail.summarize(routed).select(
        "event_type", F.to_date(F.coalesce(
            F.try_to_timestamp("event_timestamp", F.lit("yyyy-MM-dd HH:mm:ss")),
            F.try_to_timestamp("event_timestamp", F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        )).alias("event_day"), "event_id")
    exact_ids = {(r.event_type, r.event_day): r.n for r in day.groupBy("event_type", "event_day").agg(F.count_distinct("event_id").alias("n")).collect()}
    approx_ids = {(r.event_type, r.event_day): r.approx_ids for r in report_jobs.approx_distinct_events_by_type_day(spark, folder).collect()}
    assert set(approx_ids) == set(exact_ids)
    assert all(abs(approx_ids[k] - n) <= 0.05 * n for k, n in exact_ids.items())
