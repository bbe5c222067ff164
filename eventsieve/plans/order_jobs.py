"""Orders as tables of their own, made from the good events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.functions.eventtime import parse_event_time
from eventsieve.plans import retail
from eventsieve.plans.stream_jobs import build_refresh
from eventsieve.sources.contract import BRONZE_TABLE, GOOD_TABLE
from eventsieve.streaming.keyed import BucketVersions, KeyedTable
from eventsieve.streaming.refresh import Refresh
from eventsieve.streaming.workspace import Workspace

ORDERS = (
    "order_id string, event_time timestamp_ntz, event_id string, event_type string, status string, store_id string,"
    " order_date string, currency string, customer_id string, grand_total double"
)
SALES = (
    "order_date string, store_id string, currency string, status string, n_orders bigint, grand_total_sum double"
)
SALES_KEY = ("order_date", "store_id", "currency", "status")


def order_states(events: DataFrame) -> DataFrame:
    """What each event says about its order; events without an order id say nothing."""
    order = F.col("payload.order")
    return events.filter(order["order_id"].isNotNull()).select(
        order["order_id"].alias("order_id"),
        parse_event_time(F.col("event_timestamp")).alias("event_time"),
        "event_id",
        "event_type",
        *(order[name].alias(name) for name in ("status", "store_id", "order_date", "currency")),
        order["customer"]["customer_id"].alias("customer_id"),
        order["totals"]["grand_total"].alias("grand_total"),
    )


class OrderTables:
    """The newest state of every order, and sales by store and day.

    Sales are added up for each bucket of orders.  A bucket that changes is added
    up anew, so an order that moves to another day, store or status leaves its
    old group, and no sum is ever corrected by subtraction.
    """

    def __init__(self, r: Refresh) -> None:
        self.refresh_of = r
        self.orders = KeyedTable(r.spark, r.ws.table_location("current_orders"), ORDERS, "order_id")
        self.sales = BucketVersions(r.spark, r.ws.table_location("store_daily_sales"), SALES)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        # Micro-batches are numbered anew in each epoch, versions go on.
        version = (self.refresh_of.epoch.number << 32) + batch_id
        orders, whole = self.orders.merge(order_states(batch), version)
        currency = F.upper(F.regexp_replace("currency", r"^\s+|\s+$", "")).alias("currency")
        groups = orders.withColumn("currency", currency).groupBy("bucket", *SALES_KEY)
        self.sales.write(groups.agg(F.count("*").alias("n_orders"), F.sum("grand_total").alias("grand_total_sum")), version, whole)

    def update(self) -> None:
        """Take in the good events that are new since the last update."""
        r = self.refresh_of
        stream = r.stream(GOOD_TABLE).writeStream.foreachBatch(self._take)
        stream.option("checkpointLocation", r.checkpoint("current_orders")).trigger(availableNow=True).start().awaitTermination()

    def daily_sales(self) -> DataFrame:
        total = (F.sum("n_orders").alias("n_orders"), F.sum("grand_total_sum").alias("grand_total_sum"))
        return self.sales.read().groupBy(*SALES_KEY).agg(*total)


def _updated(spark: SparkSession, data_dir: str, label: str) -> OrderTables:
    r = build_refresh(spark, data_dir, label)
    r.refresh([BRONZE_TABLE, GOOD_TABLE])
    found = OrderTables(r)
    found.update()
    return found


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest known state of every order, whatever the order of landing."""
    return _updated(spark, data_dir, "current_orders").orders.read()


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their value by store, order date, currency and status."""
    return _updated(spark, data_dir, "store_daily_sales").daily_sales()


#: Child table, its array in the order, its id, and what is summed of it.
CHILDREN = (
    ("order_products", "products", "product_id", "unit_price"),
    ("order_payments", "payments", "payment_id", "amount"),
    ("order_promotions", "promotions", "promo_id", "discount_amount"),
    ("order_shipments", "shipments", "shipment_id", None),
    ("order_packages", "packages", "package_id", "weight_kg"),
)


def _flat(value: Column, dtype: T.StructType, prefix: str = "") -> list[Column]:
    """All fields of a struct as columns; those of inner structs get its name."""
    columns = []
    for field in dtype:
        inner = isinstance(field.dataType, T.StructType)
        columns += _flat(value[field.name], field.dataType, f"{prefix}{field.name}_") if inner else [value[field.name].alias(prefix + field.name)]
    return columns


def child_rows(events: DataFrame, array: str) -> DataFrame:
    """The elements of one of the order's arrays, with ``order_id`` and their
    places, once each however many events repeat them.

    Packages lie in shipments, whose place is their ``parent_position``.
    """
    order, none = F.col("payload.order"), F.lit(None).cast("int").alias("parent_position")
    rows = events.select(order["order_id"].alias("order_id"), none, F.posexplode(order["shipments" if array == "packages" else array]).alias("position", "element"))
    if array == "packages":
        rows = rows.select("order_id", F.col("position").alias("parent_position"), F.posexplode("element.packages").alias("position", "element"))
    element = rows.schema["element"].dataType
    return rows.filter("element IS NOT NULL").select("order_id", "parent_position", "position", *_flat(F.col("element"), element)).distinct()


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrays in all good orders as five tables that join by ``order_id``.

    The tables hold every field; returned are their keys and one measure each."""
    ws = Workspace.create(spark, "flatten_orders")
    good = retail.good_rows(retail.bronze_rows(spark, data_dir))
    found = []
    for table, array, key, measure in CHILDREN:
        name = ws.table(table).replace("`", "")
        child_rows(good, array).write.option("path", ws.table_location(table)).saveAsTable(name)
        value = F.col(measure) if measure else F.lit(None)
        found.append(
            spark.read.table(name).select(
                F.lit(table).alias("child_table"), "order_id", "parent_position", "position",
                F.col(key).alias("child_id"), value.cast("double").alias("measure"),
            )
        )
    return reduce(DataFrame.union, found).distinct()


def product_pairs(purchases: DataFrame) -> DataFrame:
    """Every two products that an order holds, the orders that hold both, and how
    much more often than chance that is (``lift``).

    An order holds the different products of all its events, so events that
    arrive again change nothing.
    """
    order = F.col("payload.order")
    orders = purchases.filter(order["order_id"].isNotNull()).select(order["order_id"].alias("order_id"), order["products"]["product_id"].alias("products"))
    held = orders.select("order_id", F.explode("products").alias("product")).na.drop().distinct()
    other = held.withColumnRenamed("product", "product_b")
    pairs = held.withColumnRenamed("product", "product_a").join(other, "order_id").filter("product_a < product_b")
    both = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders"))
    alone = held.groupBy("product").agg(F.count("*").cast("double").alias("n"))
    counts = [alone.select(F.col("product").alias(name), F.col("n").alias(f"n_{name}")) for name in ("product_a", "product_b")]
    total = orders.agg(F.count_distinct("order_id").alias("total"))
    # The total is one row, so this join only adds a column.
    rows = both.join(counts[0], "product_a").join(counts[1], "product_b").join(F.broadcast(total))
    lift = F.col("n_orders") * F.col("total") / (F.col("n_product_a") * F.col("n_product_b"))
    return rows.select("product_a", "product_b", "n_orders", lift.alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, for recommendations and bundles."""
    good = retail.good_rows(retail.bronze_rows(spark, data_dir))
    return product_pairs(good.filter(F.col("event_type") == "purchase"))
