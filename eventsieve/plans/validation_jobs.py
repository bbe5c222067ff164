"""Validation jobs: flags, reasons and the good/bad split over event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.operators import validation
from eventsieve.operators.validation import REASON_COLUMN, ValidationRules
from eventsieve.plans import retail
from eventsieve.sources.contract import RESCUE_COLUMN


def _flag_and_reason(df: DataFrame, rules: ValidationRules, keep: list[str]) -> DataFrame:
    return df.select(
        *[F.col(c) for c in keep],
        validation.validity_flag(df, rules).alias("is_valid"),
        validation.failure_reason(df, rules).alias(REASON_COLUMN),
    )


def flag_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The never-NULL validity flag of every raw row under the default rules."""
    bronze = retail.bronze_rows(spark, data_dir)
    return bronze.select(
        "event_id", "event_type", "event_timestamp", validation.validity_flag(bronze).alias("is_valid")
    )


def failure_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejection reason of every raw row, NULL on valid rows."""
    bronze = retail.bronze_rows(spark, data_dir)
    return bronze.select(
        "event_id", "event_type", "event_timestamp", validation.failure_reason(bronze).alias(REASON_COLUMN)
    )


def split_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good/bad split as one frame with a side column ('good' or 'bad')."""
    good, bad = validation.split_valid(retail.bronze_rows(spark, data_dir))
    return retail.summarize(good).withColumn("side", F.lit("good")).unionByName(
        retail.summarize(bad).withColumn("side", F.lit("bad"))
    ).select("side", *[c for c in retail.summarize(good).columns])


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level required columns only, on the conforming feed."""
    rules = ValidationRules.of(required_columns=("event_id", "event_type", "event_timestamp", "payload"))
    return _flag_and_reason(retail.read_table(spark, data_dir, "landed_events"), rules, ["event_id", "event_type"])


def require_column_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """A required column the schema lacks (source, renamed origin) fails every row."""
    rules = ValidationRules.of(required_columns=("event_id", "source"))
    return _flag_and_reason(retail.read_table(spark, data_dir, "retyped_events"), rules, ["event_id", "event_type"])


def require_nested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The required path payload.order only; a NULL payload fails it."""
    rules = ValidationRules.of(required_paths=("payload.order",))
    return _flag_and_reason(retail.read_table(spark, data_dir, "landed_events"), rules, ["event_id", "event_type"])


def require_no_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift check alone, on a table with a rescue column and on one without."""
    rules = ValidationRules.of(rescue_column=RESCUE_COLUMN)
    keep = ["event_id", "event_type"]
    prior = _flag_and_reason(retail.read_table(spark, data_dir, retail.PRIOR_BRONZE), rules, keep)
    landed = _flag_and_reason(retail.read_table(spark, data_dir, "landed_events"), rules, keep)
    return prior.withColumn("table_name", F.lit(retail.PRIOR_BRONZE)).unionByName(
        landed.withColumn("table_name", F.lit("landed_events"))
    ).select("table_name", *keep, "is_valid", REASON_COLUMN)


def validate_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller-given rules with names the table lacks (case counts)."""
    rules = ValidationRules.of(
        required_columns=("event_id", "Source"),
        required_paths=("payload.order.customer.customer_id", "payload.order.coupon"),
        rescue_column=RESCUE_COLUMN,
    )
    return _flag_and_reason(retail.read_table(spark, data_dir, retail.PRIOR_BRONZE), rules, ["event_id", "event_type"])


def validate_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same validator on a flat event table with its own required columns."""
    rules = ValidationRules.of(required_columns=("event_id", "ts", "event_type", "user_id"))
    return _flag_and_reason(retail.read_table(spark, data_dir, "events"), rules, ["event_id", "ts", "event_type"])

