"""Active customers from small stored summaries, one for each day.

A summary is a HyperLogLog sketch of the day's customers.  Sketches of any days
add up to one of all their customers, so a report over weeks reads a few
kilobytes a day and none of the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.eventtime import event_day
from eventsieve.operators import routing
from eventsieve.plans import retail
from eventsieve.plans.stream_jobs import build_refresh
from eventsieve.sources.contract import BRONZE_TABLE, GOOD_TABLE
from eventsieve.streaming.keyed import BucketVersions
from eventsieve.streaming.refresh import Refresh

#: Sketches have 2**14 registers: 16 KB a day, with a standard error below 1%.
REGISTERS_LOG2 = 14
WEEK, FOUR_WEEKS = 7, 28


class DailyCustomers:
    """One sketch of customers per event day, kept up to date with the routed events."""

    def __init__(self, r: Refresh, routes: list[tuple[str, str]]) -> None:
        self.refresh_of, self.routes = r, routes
        self.days = BucketVersions(r.spark, r.ws.table_location("daily_customers"), "event_day date, customers binary")

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        version = (self.refresh_of.epoch.number << 32) + batch_id
        customer = F.col("payload.order.customer.customer_id")
        seen = routing.routed(batch, self.routes).select(event_day(F.col("event_timestamp")).alias("event_day"), customer.alias("customer")).na.drop()
        # Sketches leave out empty strings, so they take a hash of the id.
        new = seen.groupBy("event_day").agg(F.hll_sketch_agg(F.xxhash64("customer"), REGISTERS_LOG2).alias("customers"))
        before = self.days.read(self.days.buckets(before=version).values())
        days = before.unionByName(new).groupBy("event_day").agg(F.hll_union_agg("customers").alias("customers"))
        self.days.write(days.withColumn("bucket", F.lit(0)), version, whole=True)

    def update(self) -> None:
        """Add the good events that are new since the last update."""
        r = self.refresh_of
        stream = r.stream(GOOD_TABLE).writeStream.foreachBatch(self._take)
        stream.option("checkpointLocation", r.checkpoint("daily_customers")).trigger(availableNow=True).start().awaitTermination()

    def active(self) -> DataFrame:
        """Customers of the week and of the four weeks up to every day that has events."""
        days = self.days.read()
        later = days.select("event_day", "customers", F.explode(F.sequence(F.lit(0), F.lit(FOUR_WEEKS - 1))).alias("age"))
        later = later.select(F.date_add("event_day", F.col("age")).alias("event_day"), "age", "customers")
        count = lambda sketches: F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("double")
        return later.join(days.select("event_day"), "event_day").groupBy("event_day").agg(
            count(F.when(F.col("age") < WEEK, F.col("customers"))).alias("customers_7d"), count(F.col("customers")).alias("customers_28d")
        )


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and four-weekly active customers for every day, from the stored summaries."""
    r = build_refresh(spark, data_dir, "active_customers")
    r.refresh([BRONZE_TABLE, GOOD_TABLE])
    found = DailyCustomers(r, retail.route_targets(spark, data_dir))
    found.update()
    return found.active()
