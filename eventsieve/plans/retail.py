"""The retail event pipeline as one configuration of the generic operators.

Landing feeds arrive as Parquet files: ``landed_events`` (files that match the
contract), ``coupon_events`` (a newer producer with extra fields) and
``retyped_events`` (a producer that renamed and retyped fields).  They land in
``bronze_raw_events`` with drift rescued, are split into
``silver_good_records`` and ``silver_bad_records`` (with a reason), and good
rows are routed into one ``silver_event_<type>`` table per routed type.

The helpers here build those layers as batch DataFrames from a data folder
holding one ``<feed>.parquet`` per feed; :mod:`eventsieve.streaming.refresh`
builds the same layers incrementally as streaming tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.operators import routing, validation
from eventsieve.operators.drift import RESCUE
from eventsieve.sources import files
from eventsieve.sources.contract import (
    BAD_TABLE,
    BRONZE_TABLE,
    DEFAULT_EXPECTATIONS,
    GOOD_TABLE,
    RESCUE_COLUMN,
    retail_event_contract,
)

LANDING_FEEDS = ("landed_events", "coupon_events", "retyped_events")
PRIOR_BRONZE = "prior_bronze"
STAMPED_EVENTS = "stamped_events"
ROUTE_TARGETS = "route_targets"
EXPECTATION_RULES = "expectation_rules"
CONTRACT_FIELDS = "contract_fields"
# The three tables of a refresh above the routed ones, upstream first.
LAYER_TABLES = (BRONZE_TABLE, GOOD_TABLE, BAD_TABLE)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def feed_glob(feeds: Sequence[str] = LANDING_FEEDS) -> str:
    """A file-name glob matching the given feeds' files."""
    return "{" + ",".join(f"{f}.parquet" for f in feeds) + "}"


def feed_landing(data_dir: str, feeds: Sequence[str] = LANDING_FEEDS) -> str:
    """The given feeds in a data folder as a landing to ingest from; each feed
    is a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{feed_glob(feeds)}"


def summary_columns(df: DataFrame, with_rescue: bool = True) -> list[Column]:
    """The flat view of an event used by reports: envelope fields, order id,
    customer id and grand total from the order (NULL under a NULL ancestor)."""
    order = F.col("payload").getField("order")
    cols = [
        F.col("event_id"),
        F.col("event_timestamp"),
        F.col("event_type"),
        F.col("source"),
        F.col("version"),
        order.getField("order_id").alias("order_id"),
        order.getField("customer").getField("customer_id").alias("customer_id"),
        order.getField("totals").getField("grand_total").alias("grand_total"),
    ]
    if with_rescue:
        cols.append(F.col(RESCUE_COLUMN))
    return cols


def summarize(df: DataFrame, with_rescue: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    return df.select(*summary_columns(df, with_rescue), *[F.col(c) for c in extra])


def bronze_rows(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = LANDING_FEEDS, mode: str = RESCUE
) -> DataFrame:
    """The raw table's rows as a batch: every feed file in the contract layout
    with drift rescued, one row per landed row."""
    paths = [table_path(data_dir, f) for f in feeds]
    return files.read_landing(spark, paths, retail_event_contract(), mode)


def good_rows(bronze: DataFrame) -> DataFrame:
    return validation.good_rows(bronze)


def bad_rows(bronze: DataFrame) -> DataFrame:
    return validation.quarantine(bronze)


def route_targets(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    return routing.routes_from_table(read_table(spark, data_dir, ROUTE_TARGETS))


def expectation_rules(spark: SparkSession, data_dir: str) -> list[tuple[int, str, str, str]]:
    """(rule_id, table_name, rule_name, predicate) from the rule table."""
    rows = (
        read_table(spark, data_dir, EXPECTATION_RULES)
        .select("rule_id", "table_name", "rule_name", "predicate")
        .orderBy("rule_id")
        .limit(100_001)
        .collect()
    )
    if len(rows) > 100_000:
        raise ValueError("expectation rule table has more than 100000 rows")
    return [(r.rule_id, r.table_name, r.rule_name, r.predicate) for r in rows]


def rules_for(rules: Sequence[tuple[int, str, str, str]], table: str) -> dict[str, str]:
    found = {name: pred for _, t, name, pred in rules if t == table}
    return found or dict(DEFAULT_EXPECTATIONS)

