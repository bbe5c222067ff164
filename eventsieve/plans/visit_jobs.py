"""Customers' visits, kept up to date as events land, however late they arrive.

A visit is a span of event time without a gap of more than half an hour.  Spans
can be joined in any order, so the stored ones stand for all events before them:
a late event makes a span longer, or closes the gap between two.

Stored spans are joined within a day of a customer, which spreads a customer with
very many events over many buckets.  Readers join them across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventsieve.functions.eventtime import parse_event_time
from eventsieve.plans.stream_jobs import build_refresh
from eventsieve.sources.contract import BRONZE_TABLE, GOOD_TABLE
from eventsieve.streaming.keyed import KeyedTable
from eventsieve.streaming.refresh import Refresh

GAP = "INTERVAL 30 MINUTES"
#: A row for each order in a visit, and one for events without an order.
SPANS = (
    "customer_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, order_id string, n_rows bigint, purchased boolean"
)


def event_spans(events: DataFrame) -> DataFrame:
    """Every event of a known customer and time as a span of its own."""
    order, time = F.col("payload.order"), parse_event_time(F.col("event_timestamp"))
    bought = F.lower(F.regexp_replace("event_type", r"^\s+|\s+$", "")) == "purchase"
    return events.select(
        order["customer"]["customer_id"].alias("customer_id"),
        time.alias("visit_start"),
        time.alias("visit_end"),
        order["order_id"].alias("order_id"),
        F.lit(1).cast("long").alias("n_rows"),
        F.coalesce(bought, F.lit(False)).alias("purchased"),
    ).na.drop(subset=["customer_id", "visit_start"])


def joined_spans(spans: DataFrame, *within: str) -> DataFrame:
    """The spans with those joined that lie at most ``GAP`` apart and agree in the
    columns ``within``; a visit's rows share its start."""
    key = ["customer_id", *within]
    totals = (F.max("visit_end").alias("visit_end"), F.sum("n_rows").alias("n_rows"), F.max("purchased").alias("purchased"))
    rows = spans.groupBy(*key, "visit_start", "order_id").agg(*totals)
    order = W.partitionBy(*key).orderBy("visit_start")
    reached = F.max("visit_end").over(order.rowsBetween(W.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("visit_start") > reached + F.expr(GAP)), F.col("visit_start"))
    starts = rows.groupBy(*key, "visit_start").agg(F.max("visit_end").alias("visit_end")).withColumn("opens", opens)
    starts = starts.select(*key, "visit_start", F.last("opens", ignorenulls=True).over(order).alias("first"))
    joined = rows.join(starts, [*key, "visit_start"]).groupBy(*key, F.col("first").alias("visit_start"), "order_id")
    return joined.agg(*totals)


class Visits(KeyedTable):
    """Stored spans in buckets by customer and day."""

    def __init__(self, r: Refresh) -> None:
        super().__init__(r.spark, r.ws.table_location("customer_visits"), SPANS, "customer_id")
        self.refresh_of = r

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("customer_id", F.to_date("visit_start")), F.lit(self.count)).cast("int").alias("bucket")

    def _reduced(self, rows: DataFrame) -> DataFrame:
        by_day = joined_spans(rows.withColumn("day", F.to_date("visit_start")), "bucket", "day")
        return by_day.select("bucket", *self.schema.fieldNames())

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(event_spans(batch), (self.refresh_of.epoch.number << 32) + batch_id)

    def update(self) -> None:
        """Take in the good events that are new since the last update."""
        r = self.refresh_of
        stream = r.stream(GOOD_TABLE).writeStream.foreachBatch(self._take)
        stream.option("checkpointLocation", r.checkpoint("customer_visits")).trigger(availableNow=True).start().awaitTermination()

    def sessions(self) -> DataFrame:
        """One row per visit: its time, events and orders, and whether it led to a purchase."""
        return joined_spans(self.read()).groupBy("customer_id", F.col("visit_start").alias("session_start")).agg(
            F.max("visit_end").alias("session_end"),
            F.sum("n_rows").alias("n_rows"),
            F.count("order_id").alias("n_orders"),
            F.max("purchased").alias("purchased"),
        )


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's visits, and which of them led to a purchase."""
    r = build_refresh(spark, data_dir, "customer_sessions")
    r.refresh([BRONZE_TABLE, GOOD_TABLE])
    visits = Visits(r)
    visits.update()
    return visits.sessions()
