"""Visits against a plain split of every customer's events by gaps."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from datadirs import data_root
from eventsieve.plans import retail, visit_jobs
from eventsieve.sources.contract import BRONZE_TABLE, GOOD_TABLE
from eventsieve.streaming.refresh import Refresh
from eventsieve.streaming.workspace import Workspace


def plain_sessions(spans):
    events, found = defaultdict(list), {}
    for customer, time, _, order_id, _, purchased in spans:
        events[customer].append((time, order_id, purchased))
    for customer, rows in events.items():
        rows.sort(key=lambda row: row[0])
        parts = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row[0] - before[0] > dt.timedelta(minutes=30):
                parts.append([])
            parts[-1].append(row)
        for part in parts:
            orders = {order_id for _, order_id, _ in part} - {None}
            found[customer, part[0][0]] = (part[-1][0], len(part), len(orders), any(p for *_, p in part))
    return found


def as_found(sessions):
    rows = [tuple(row) for row in sessions.collect()]
    found = {row[:2]: row[2:] for row in rows}
    assert len(found) == len(rows)
    return found


def workspace(spark, tmp_path):
    return Workspace.create(spark, "test", root=str(tmp_path / "ws"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_visits_over_landings(spark, tmp_path, folder):
    ws, data_dir = workspace(spark, tmp_path), str(data_root() / folder)
    for feeds in (("coupon_events",), retail.LANDING_FEEDS, retail.LANDING_FEEDS):
        r = Refresh(spark, ws, data_dir, glob=retail.feed_glob(feeds), max_files_per_trigger=1)
        r.refresh([BRONZE_TABLE, GOOD_TABLE])
        visits = visit_jobs.Visits(r)
        before = visits.buckets()
        visits.update()
        spans = visit_jobs.event_spans(retail.good_rows(retail.bronze_rows(spark, data_dir, feeds)))
        assert as_found(visits.sessions()) == plain_sessions(spans.collect())
    assert visits.buckets() == before


def test_late_events_join_visits_across_midnight(spark, tmp_path):
    visits = visit_jobs.Visits(Refresh(spark, workspace(spark, tmp_path), str(data_root() / "odd")))
    rand, start, seen = random.Random(5), dt.datetime(2026, 6, 1, 20), []
    for version in range(4):
        times = [start + dt.timedelta(minutes=rand.randrange(0, 60 * 30)) for _ in range(25)]
        rows = [(rand.choice("ab"), t, t, rand.choice(["o1", "o2", "", None]), 1, rand.random() < 0.1) for t in times]
        seen += rows
        for _ in range(2):  # A batch that runs again replaces itself.
            visits.merge(spark.createDataFrame(rows, visit_jobs.SPANS), version)
        assert as_found(visits.sessions()) == plain_sessions(seen)
