"""The NULL leaf profile of good events against a plain-Python count."""

import pyarrow.parquet as pq

from datadirs import data_root
from eventsieve.plans import report_jobs


def _good(folder):
    rows = []
    for name in ("landed_events", "coupon_events", "retyped_events"):
        for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist():
            order = (r["payload"] or {}).get("order")
            if None in (r["event_id"], r["event_type"], r["event_timestamp"], r["payload"], order):
                continue
            if name == "coupon_events":
                gifts = [p for p in (order.get("products") or []) if p is not None and p.get("gift") is not None]
                if r["coupon"] is not None or order.get("gift_wrap") is not None or gifts:
                    continue
            if name == "retyped_events":
                totals = order.get("totals")
                if r["origin"] is not None or r["version"] is not None:
                    continue
                if totals is not None and totals.get("grand_total") is not None:
                    continue
                # The conformed row has no source or version, and a NULL grand total.
                r = dict(r, source=None, version=None)
            rows.append(r)
    return rows


def _count(value, segments):
    """(positions, nulls) of one leaf below ``value``."""
    if not segments:
        return 1, int(value is None)
    name, is_array = segments[0]
    child = None if value is None else value.get(name)
    if not is_array:
        return _count(child, segments[1:])
    if child is None:
        return 0, 0
    pos = nul = 0
    rest = segments[1:]
    for element in child:
        if any(a for _, a in rest):
            p, n = _count(element, rest)
        else:
            p, n = 1, int(_count(element, rest)[1] > 0)
        pos, nul = pos + p, nul + n
    return pos, nul


def _segments(path):
    return [(s[:-2], True) if s.endswith("[]") else (s, False) for s in path.split(".")]


def test_profile_matches_a_plain_count(spark):
    folder = str(data_root() / "odd")
    got = {r.path: (r.n_positions, r.n_null) for r in report_jobs.null_leaf_profile(spark, folder).collect()}
    good = _good(folder)
    for path, (positions, nulls) in got.items():
        want_p = want_n = 0
        for row in good:
            p, n = _count(row, _segments(path))
            want_p, want_n = want_p + p, want_n + n
        assert (positions, nulls) == (want_p, want_n), path
