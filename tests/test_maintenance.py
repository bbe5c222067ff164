"""Erasing, repairing and compacting the tables while their streams go on."""

import json
import re
from collections import Counter

import pytest

from datadirs import data_root
from eventsieve.operators.repair import restore_known_fields
from eventsieve.plans import retail, upkeep_jobs
from eventsieve.sources.contract import BAD_TABLE, BRONZE_TABLE, GOOD_TABLE, load_contract_table
from eventsieve.streaming import maintenance
from eventsieve.streaming.refresh import Refresh
from eventsieve.streaming.workspace import Workspace
from pyspark.sql import functions as F

GUEST = "GUEST-CHECKOUT"


def started(spark, tmp_path, folder="sf0.001", feeds=("landed_events", "retyped_events")):
    ws = Workspace.create(spark, "test", root=str(tmp_path / "ws"))
    data_dir = str(data_root() / folder)
    r = Refresh(spark, ws, data_dir, glob=retail.feed_glob(feeds))
    r.refresh()
    return r, lambda: Refresh(spark, ws, data_dir, glob=retail.feed_glob())


def rows(df):
    return Counter(df.select(F.to_json(F.struct("*"))).toPandas().iloc[:, 0])


def counts(r):
    return {row.table_name: row.row_count for row in r.row_counts().collect()}


def test_erased_rows_stay_away_and_new_ones_arrive_once(spark, tmp_path):
    r, all_feeds = started(spark, tmp_path)
    customer = F.col("payload.order.customer.customer_id")
    before = {t: rows(r.table(t).filter(~F.coalesce(customer == GUEST, F.lit(False)))) for t in r.spec.all_tables}
    comment = "Raw events that pass every validation check."
    found = maintenance.erase(r, customer == GUEST)
    assert found[BRONZE_TABLE].rows_erased > 0
    assert {t: rows(r.table(t)) for t in r.spec.all_tables} == before
    assert spark.catalog.getTable(r.ws.table(GOOD_TABLE).replace("`", "")).description == comment
    assert not any(table.rows_erased for table in maintenance.erase(r, customer == GUEST).values())
    r.refresh()
    assert {t: rows(r.table(t)) for t in r.spec.all_tables} == before
    later = all_feeds()
    later.refresh()
    new = retail.bronze_rows(spark, str(data_root() / "sf0.001"), ("coupon_events",))
    assert rows(later.table(BRONZE_TABLE)) == before[BRONZE_TABLE] + rows(new)
    after = counts(later)
    assert after[BRONZE_TABLE] == after[GOOD_TABLE] + after[BAD_TABLE]
    later.refresh()
    assert counts(later) == after


def test_compacting_keeps_every_row_and_runs_once(spark, tmp_path):
    r, all_feeds = started(spark, tmp_path)
    before = {t: rows(r.table(t)) for t in r.spec.all_tables}
    maintenance.compact(r)
    epoch = r.epoch.number
    assert epoch == 1
    assert {t: rows(r.table(t)) for t in r.spec.all_tables} == before
    assert all(len(r.table(t).inputFiles()) <= 1 for t in r.spec.all_tables)
    maintenance.compact(r)
    assert r.epoch.number == epoch
    later = all_feeds()
    later.refresh()
    assert rows(later.table(BRONZE_TABLE)) == rows(retail.bronze_rows(spark, str(data_root() / "sf0.001")))


def repaired(row, coupon_type=str):
    """What a quarantined row should become, in plain Python."""
    rest = json.loads(row["_rescued_data"]) if row["_rescued_data"] else {}
    row["coupon"] = rest.pop("coupon", None)
    row["source"] = rest.pop("origin", row["source"])
    version = rest.pop("version", None)
    row["version"] = row["version"] if version is None else str(version)
    total = rest.get("payload.order.totals.grand_total")
    if total is not None and re.fullmatch(r"-?[0-9]+([.,][0-9]+)?", total):
        row["grand_total"] = float(rest.pop("payload.order.totals.grand_total").replace(",", "."))
    reason = None
    for name in ("event_id", "event_type", "event_timestamp"):
        reason = f"{name} is null" if row[name] is None else reason
    reason = row["kept_reason"] if row["no_order"] else reason
    row["_validation_error"] = "schema drift detected (rescued data present)" if rest else reason
    row["_rescued_data"] = json.dumps(rest, sort_keys=True) if rest else None
    return row


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_rows_move_once(spark, tmp_path, folder):
    r, _ = started(spark, tmp_path, folder, retail.LANDING_FEEDS)
    bad, good = r.table(BAD_TABLE), r.table(GOOD_TABLE)
    extra = (F.col("payload.order").isNull().alias("no_order"), F.lit("payload.order is null").alias("kept_reason"))
    names = ("event_id", "event_timestamp", "event_type", "source", "version", "order_id", "customer_id", "grand_total", "coupon", "_rescued_data", "_validation_error")
    wanted = [repaired(row.asDict()) for row in bad.select(*retail.summary_columns(bad), *extra).collect()]
    wanted = Counter(tuple(row[name] for name in names) for row in wanted)
    good_before = counts(r)[GOOD_TABLE]
    contract = load_contract_table(retail.read_table(spark, str(data_root() / folder), "contract_fields"), max_version=2)
    fixed = maintenance.repair(r, restore_known_fields, contract)
    text = lambda row: json.dumps(json.loads(row), sort_keys=True) if row else row
    summary = fixed.select(*retail.summary_columns(fixed, False), "coupon", "_rescued_data", "_validation_error").collect()
    assert Counter((*row[:9], text(row[9]), row[10]) for row in summary) == wanted
    moved = sum(n for row, n in wanted.items() if row[-1] is None)
    after = counts(r)
    assert moved > 0 and after[GOOD_TABLE] == good_before + moved
    assert after[BRONZE_TABLE] == after[GOOD_TABLE] + after[BAD_TABLE]
    for event_type, table in r.spec.routes:
        assert after[table] == r.table(GOOD_TABLE).filter(F.col("event_type") == event_type).count()
    maintenance.repair(r, restore_known_fields, contract)
    r.refresh()
    assert counts(r) == after


def test_upkeep_jobs_report_their_tables(spark, sf0001):
    erased = upkeep_jobs.erase_customer(spark, sf0001).collect()
    assert len(erased) == 9 and all(row.rows_before == row.rows_erased + row.rows_after for row in erased)
    compacted = upkeep_jobs.compact_tables(spark, sf0001).collect()
    assert all(row.rows_before == row.rows_after <= row.rows_final for row in compacted)
    assert all(row.files_after <= min(1, row.files_before) for row in compacted)
    assert "coupon" in upkeep_jobs.reprocess_quarantine(spark, sf0001).columns
