"""Jobs over the landing feeds that show how drift is read, rescued or dropped.

Each job takes a data folder holding one ``<feed>.parquet`` per feed and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventsieve.operators import drift, profiling, proposal
from eventsieve.plans import retail
from eventsieve.sources import files
from eventsieve.sources.contract import RESCUE_COLUMN, load_contract_table, retail_event_contract


def read_with_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conforming and newer-producer files read together under the contract:
    exactly the contract's columns, extra fields not read."""
    paths = [retail.table_path(data_dir, f) for f in ("landed_events", "coupon_events")]
    df = files.read_with_contract(spark, paths, retail_event_contract())
    return retail.summarize(df, with_rescue=False)


def rescue_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """New fields (coupon, gift_wrap, per-product gift) move into _rescued_data."""
    return retail.summarize(retail.bronze_rows(spark, data_dir, ("landed_events", "coupon_events")))


def rescue_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed and retyped fields are rescued as sent, never converted."""
    return retail.summarize(retail.bronze_rows(spark, data_dir, ("retyped_events",)))


def evolve_none(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient ingest: drifted fields dropped, nothing rescued."""
    return retail.summarize(retail.bronze_rows(spark, data_dir, mode=drift.NONE))


def schema_diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing feed, every field that is extra, missing or retyped against
    the version-1 contract kept in the contract field table.

    Only schemas are compared (one footer read per feed); the result is a
    small table built from that comparison.
    """
    contract = load_contract_table(retail.read_table(spark, data_dir, retail.CONTRACT_FIELDS), max_version=1)
    rows = []
    for feed in retail.LANDING_FEEDS:
        schema = spark.read.parquet(retail.table_path(data_dir, feed)).schema
        for ch in drift.diff_schema(schema, contract):
            rows.append((feed, ch.path, ch.change, ch.file_type, ch.contract_type))
    return spark.createDataFrame(
        rows, "table_name string, path string, change string, file_type string, contract_type string"
    )


def _bronze_and_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = retail.bronze_rows(spark, data_dir)
    prior = retail.read_table(spark, data_dir, retail.PRIOR_BRONZE)
    cols = ["event_id", "event_timestamp", RESCUE_COLUMN]
    return bronze.select(*cols).unionByName(prior.select(*cols))


def rescued_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rescued field path in the raw rows and the kept prior raw table,
    with how many rows carry it."""
    return profiling.rescued_key_counts(_bronze_and_prior(spark, data_dir))


def rescued_value_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rescued coupon as a typed column, for rows whose rescue object has it."""
    df = _bronze_and_prior(spark, data_dir)
    return df.filter(profiling.has_rescued_key(RESCUE_COLUMN, "coupon")).select(
        "event_id", "event_timestamp", profiling.rescued_value(RESCUE_COLUMN, "coupon").alias("coupon")
    )


def propose_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next contract's fields: every rescued path with the narrowest type
    that fits all its values and the type it has now."""
    fields = retail.read_table(spark, data_dir, retail.CONTRACT_FIELDS).filter("since_version = 1")
    return proposal.proposed_fields(_bronze_and_prior(spark, data_dir), RESCUE_COLUMN, fields)


def conform_feed(spark: SparkSession, data_dir: str, feed: str, mode: str = drift.RESCUE) -> DataFrame:
    """One feed in the contract layout (nested), drift handled per ``mode``."""
    return retail.bronze_rows(spark, data_dir, (feed,), mode)

