"""Each job against DuckDB SQL that states its result, on whole tables."""

import pytest

from compare import assert_same
from datadirs import data_root
from eventsieve.plans import drift_jobs, duckdb_sql as sql, report_jobs, source_jobs, stream_jobs, validation_jobs

BATCH = [
    (report_jobs.outcome_counts, sql.OUTCOME_COUNTS),
    (validation_jobs.flag_valid, sql.FLAG_VALID),
    (validation_jobs.failure_reason, sql.FAILURE_REASON),
    (report_jobs.expectations_on_raw, sql.RAW_EXPECTATION_COUNTS),
    (report_jobs.row_count, sql.LANDING_ROW_COUNTS),
    (report_jobs.daily_quality_report, sql.DAILY_QUALITY),
    (report_jobs.bad_rate_by_producer, sql.BAD_RATE_BY_PRODUCER),
    (report_jobs.quarantine_reason_counts, sql.QUARANTINE_REASON_COUNTS),
    (report_jobs.unrouted_good_types, sql.UNROUTED_GOOD_TYPES),
    (report_jobs.event_type_spelling_report, sql.EVENT_TYPE_SPELLING),
    (report_jobs.routed_daily_counts, sql.ROUTED_DAILY_COUNTS),
    (report_jobs.customer_routed_counts, sql.CUSTOMER_ROUTED_COUNTS),
    (validation_jobs.require_columns, sql.REQUIRE_COLUMNS),
    (validation_jobs.require_nested_paths, sql.REQUIRE_NESTED_PATHS),
    (validation_jobs.require_column_present, sql.REQUIRE_COLUMN_PRESENT),
    (validation_jobs.require_no_drift, sql.REQUIRE_NO_DRIFT),
    (validation_jobs.validate_custom_rules, sql.VALIDATE_CUSTOM_RULES),
    (validation_jobs.validate_flat_events, sql.VALIDATE_FLAT_EVENTS),
    (drift_jobs.read_with_contract, sql.READ_WITH_CONTRACT),
    (source_jobs.table_scan, sql.TABLE_SCAN),
    (report_jobs.redelivered_rows, sql.REDELIVERED_ROWS),
    (report_jobs.duplicate_event_ids, sql.DUPLICATE_EVENT_IDS),
    (drift_jobs.rescued_key_inventory, sql.RESCUED_KEY_INVENTORY),
    (drift_jobs.rescued_value_extract, sql.RESCUED_VALUE_EXTRACT),
    (report_jobs.filter_order_events, sql.ORDER_EVENTS),
    (report_jobs.email_spelling_report, sql.EMAIL_SPELLINGS),
]

STREAMING = [
    (stream_jobs.incremental_refresh, sql.TABLE_ROW_COUNTS),
    (stream_jobs.reconcile_layers, sql.RECONCILE_LAYERS),
    (stream_jobs.hourly_type_counts_stream, sql.HOURLY_TYPE_COUNTS),
    (stream_jobs.route_discovered_types, sql.GOOD_ROWS_PER_STORED_TYPE),
    (stream_jobs.good_records, sql.GOOD_EVENTS),
    (stream_jobs.route_events, sql.ROUTED_EVENTS),
    (stream_jobs.route_refund, sql.EVENTS_OF_TYPE["refund"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", BATCH, ids=[j.__name__ for j, _ in BATCH])
def test_batch_job_matches_sql(spark, folder, job, statement):
    data_dir = str(data_root() / folder)
    assert_same(job(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize("job,statement", STREAMING, ids=[j.__name__ for j, _ in STREAMING])
def test_streaming_job_matches_sql(spark, job, statement):
    data_dir = str(data_root() / "sf0.001")
    assert_same(job(spark, data_dir), data_dir, statement)
