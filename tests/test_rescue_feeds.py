"""Rescued values of the drifting feeds against a plain-Python reading of the files."""

import json
from collections import Counter

import pyarrow.parquet as pq

from datadirs import data_root
from eventsieve.plans import drift_jobs


def _canon(d):
    return json.dumps(d, sort_keys=True) if d else None


def _expected_coupon(row):
    out = {}
    if row["coupon"] is not None:
        out["coupon"] = row["coupon"]
    order = (row["payload"] or {}).get("order")
    if order:
        if order.get("gift_wrap") is not None:
            out["payload.order.gift_wrap"] = order["gift_wrap"]
        for i, p in enumerate(order.get("products") or []):
            if p is not None and p.get("gift") is not None:
                out[f"payload.order.products[{i}].gift"] = p["gift"]
    return out


def _expected_retyped(row):
    out = {}
    if row["origin"] is not None:
        out["origin"] = row["origin"]
    if row["version"] is not None:
        out["version"] = row["version"]
    order = (row["payload"] or {}).get("order")
    totals = (order or {}).get("totals")
    if totals and totals.get("grand_total") is not None:
        out["payload.order.totals.grand_total"] = totals["grand_total"]
    return out


def _spark_rescues(df):
    return Counter(
        (r.event_id, r.event_timestamp, _canon(json.loads(r._rescued_data)) if r._rescued_data else None)
        for r in df.collect()
    )


def test_new_fields_are_rescued_row_by_row(spark):
    folder = str(data_root() / "odd")
    got = _spark_rescues(drift_jobs.rescue_new_fields(spark, folder))
    want = Counter()
    for name, rule in (("landed_events", lambda r: {}), ("coupon_events", _expected_coupon)):
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist():
            want[(row["event_id"], row["event_timestamp"], _canon(rule(row)))] += 1
    assert got == want


def test_retyped_values_are_rescued_as_sent(spark):
    folder = str(data_root() / "odd")
    df = drift_jobs.rescue_type_mismatch(spark, folder)
    assert df.filter("source IS NOT NULL OR version IS NOT NULL OR grand_total IS NOT NULL").count() == 0
    want = Counter(
        (row["event_id"], row["event_timestamp"], _canon(_expected_retyped(row)))
        for row in pq.read_table(f"{folder}/retyped_events.parquet").to_pylist()
    )
    assert _spark_rescues(df) == want


def test_lenient_ingest_drops_drift_and_rescues_nothing(spark):
    from eventsieve.operators import drift
    from eventsieve.plans import retail

    folder = str(data_root() / "odd")
    df = drift_jobs.evolve_none(spark, folder)
    sizes = [pq.ParquetFile(f"{folder}/{n}.parquet").metadata.num_rows for n in retail.LANDING_FEEDS]
    assert df.count() == sum(sizes)
    assert df.filter("_rescued_data IS NOT NULL").count() == 0
    retyped = retail.summarize(drift_jobs.conform_feed(spark, folder, "retyped_events", drift.NONE))
    assert retyped.filter("source IS NOT NULL OR version IS NOT NULL OR grand_total IS NOT NULL").count() == 0
    assert "coupon" not in df.columns and "origin" not in df.columns
