"""Jobs that change stored tables: erasing, repairing and merging small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.operators.repair import restore_known_fields
from eventsieve.plans import retail
from eventsieve.plans.stream_jobs import refreshed, retail_spec
from eventsieve.sources.contract import load_contract_table
from eventsieve.streaming import maintenance
from eventsieve.streaming.refresh import Refresh
from eventsieve.streaming.workspace import Workspace


def _counts(r: Refresh) -> dict[str, int]:
    return {row.table_name: row.row_count for row in r.row_counts().collect()}


def erase_customer(spark: SparkSession, data_dir: str, customer_id: str = "GUEST-CHECKOUT") -> DataFrame:
    """One customer's events erased from all nine tables, with the rows of each
    table before and after.  Ids are compared exactly."""
    r = refreshed(spark, data_dir, "erase_customer")
    erased = maintenance.erase(r, F.col("payload.order.customer.customer_id") == customer_id)
    r.refresh()
    after = _counts(r)
    rows = [(name, table.rows_before, table.rows_erased, after[name]) for name, table in erased.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarantined row after its known drift was put right.  Those without
    a ``_validation_error`` are in the good and routed tables now."""
    r = refreshed(spark, data_dir, "reprocess_quarantine")
    contract = load_contract_table(retail.read_table(spark, data_dir, retail.CONTRACT_FIELDS), max_version=2)
    rows = maintenance.repair(r, restore_known_fields, contract)
    flat = retail.summary_columns(rows, with_rescue=False)
    return rows.select(*flat, "coupon", "_rescued_data", "_validation_error")


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files of the nine tables around a merge of their small files.

    The feeds land one after another, each followed by a refresh; the merge runs
    before the last one."""
    ws = Workspace.create(spark, "compact_tables")
    spec = retail_spec(spark, data_dir)
    feeds = ("landed_events", "retyped_events", "coupon_events")
    landing = lambda n: Refresh(spark, ws, retail.feed_landing(data_dir, feeds[:n]), spec)
    files = lambda r: {table: len(r.table(table).inputFiles()) for table in spec.all_tables}
    landing(1).refresh()
    r = landing(2)
    r.refresh()
    before, files_before = _counts(r), files(r)
    maintenance.compact(r)
    after, files_after = _counts(r), files(r)
    r = landing(3)
    r.refresh()
    final = _counts(r)
    rows = [(t, before[t], after[t], final[t], files_before[t], files_after[t]) for t in spec.all_tables]
    names = ("rows_before", "rows_after", "rows_final", "files_before", "files_after")
    return spark.createDataFrame(rows, "table_name string, " + ", ".join(f"{name} bigint" for name in names))
