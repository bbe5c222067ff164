"""Order tables against plain Python over the good events."""

from collections import Counter, defaultdict

import pytest

from datadirs import data_root
from eventsieve.plans import order_jobs, retail
from eventsieve.sources.contract import BRONZE_TABLE, GOOD_TABLE
from eventsieve.streaming.keyed import KeyedTable
from eventsieve.streaming.refresh import Refresh
from eventsieve.streaming.workspace import Workspace

# NULL is less than any value.
RANK = lambda row: [(value is not None, value) for value in row]


def newest(events):
    best = {}
    for row in map(tuple, order_jobs.order_states(events).collect()):
        if row[0] not in best or RANK(row) > RANK(best[row[0]]):
            best[row[0]] = row
    return best


def sales(orders):
    groups = defaultdict(list)
    for row in orders.values():
        currency = row[7] and row[7].strip().upper()
        groups[row[6], row[5], currency, row[4]].append(row[9])
    total = lambda values: round(sum(values), 6) if values else None
    return {key: (len(values), total([v for v in values if v is not None])) for key, values in groups.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_orders_keep_their_newest_state_over_landings(spark, tmp_path, folder):
    ws = Workspace.create(spark, "test", root=str(tmp_path / "ws"))
    data_dir = str(data_root() / folder)
    for feeds in (("coupon_events",), retail.LANDING_FEEDS, retail.LANDING_FEEDS):
        r = Refresh(spark, ws, data_dir, glob=retail.feed_glob(feeds), max_files_per_trigger=1)
        r.refresh([BRONZE_TABLE, GOOD_TABLE])
        tables = order_jobs.OrderTables(r)
        before = tables.orders.buckets()
        tables.update()
        want = newest(retail.good_rows(retail.bronze_rows(spark, data_dir, feeds)))
        got = tables.orders.read().collect()
        assert len(got) == len(want) and {tuple(row) for row in got} == set(want.values())
        found = {tuple(row[:4]): (row[4], row[5] and round(row[5], 6)) for row in tables.daily_sales().collect()}
        assert found == sales(want)
    assert tables.orders.buckets() == before


def test_only_touched_buckets_are_written(spark, tmp_path):
    schema = "id string, time int, note string"
    table = KeyedTable(spark, str(tmp_path / "t"), schema, "id", buckets=8)
    assert table.read().collect() == []
    rows = lambda *values: spark.createDataFrame(values, schema)
    table.merge(rows(*((f"k{i}", 1, "a") for i in range(50)), ("k1", None, "z"), ("k1", 1, None)), 0)
    first = table.buckets()
    assert len(first) == 8 and table.read().count() == 50
    for _ in range(2):
        table.merge(rows(("k1", 2, "new"), ("k2", 0, "late")), 1)
        changed = [bucket for bucket, folder in table.buckets().items() if folder != first[bucket]]
        assert 1 <= len(changed) <= 2
        stored = {row.id: row.note for row in table.read().collect()}
        assert len(stored) == 50 and stored["k1"] == "new" and stored["k2"] == "a"


def test_flat_tables_hold_every_element_once(spark, odd):
    good = retail.good_rows(retail.bronze_rows(spark, odd))
    want = set()
    for (order,) in good.select("payload.order").collect():
        lists = [(name, None, getattr(order, array), key, measure) for name, array, key, measure in order_jobs.CHILDREN[:4]]
        for i, shipment in enumerate(order.shipments or []):
            lists.append(("order_packages", i, shipment and shipment.packages, "package_id", "weight_kg"))
        for name, parent, elements, key, measure in lists:
            for i, element in enumerate(elements or []):
                if element is not None:
                    want.add((name, order.order_id, parent, i, element[key], element[measure] if measure else None))
    got = order_jobs.flatten_orders(spark, odd).collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert "attributes_brand" in order_jobs.child_rows(good, "products").columns
    assert "dimensions_width_cm" in order_jobs.child_rows(good, "packages").columns
