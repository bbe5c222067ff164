"""Catalog reads: register a data folder's tables and read them by qualified name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventsieve.plans import retail
from eventsieve.streaming.workspace import Workspace

CATALOG = "spark_catalog"


def register_table(spark: SparkSession, schema: str, name: str, path: str, location: str) -> str:
    """Register the Parquet data at ``path`` as external table ``schema.name``.

    The schema (database) is created at ``location`` when it does not exist.
    Returns the fully qualified name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{schema}`.`{name}` USING parquet LOCATION '{path}'")
    return f"{CATALOG}.{schema}.{name}"


def use_namespace(spark: SparkSession, catalog: str, schema: str) -> None:
    """Point the session at a catalog and schema (``USE CATALOG`` does not parse
    in open-source Spark, so the catalog API is used)."""
    spark.catalog.setCurrentCatalog(catalog)
    spark.catalog.setCurrentDatabase(schema)


def read_in_namespace(spark: SparkSession, catalog: str, schema: str, qualified: str) -> DataFrame:
    """Point the session at ``catalog.schema``, read ``qualified``, then put the
    session back where it was, so a job leaves no state behind."""
    before = (spark.catalog.currentCatalog(), spark.catalog.currentDatabase())
    use_namespace(spark, catalog, schema)
    try:
        return spark.read.table(qualified)
    finally:
        use_namespace(spark, *before)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the conforming feed, read by catalog.schema.table."""
    ws = Workspace.create(spark, "table_scan")
    qualified = register_table(
        spark, ws.database, "landed_events", retail.table_path(data_dir, "landed_events"), ws.path("db")
    )
    return retail.summarize(read_in_namespace(spark, CATALOG, ws.database, qualified), with_rescue=False)


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five rows of the orders table, read by catalog.schema.table."""
    ws = Workspace.create(spark, "table_preview")
    qualified = register_table(spark, ws.database, "orders", retail.table_path(data_dir, "orders"), ws.path("db"))
    return read_in_namespace(spark, CATALOG, ws.database, qualified).limit(n)
