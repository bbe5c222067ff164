"""Routing good events to one table per event type.

Types match exactly: no trimming, case counts.  A good row of a type with no
route reaches no routed table and is not an error.  The route list is small
configuration (one row per routed type), so it is turned into a ``CASE``
expression and an ``IN`` filter: routing is a projection over the good rows
with no join and no shuffle, and the filter reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.sources.contract import EVENT_TYPES, ROUTED_TABLE_PREFIX

# Route lists are configuration; refuse anything that looks like data.
MAX_ROUTES = 10_000


def routed_table_name(event_type: str, prefix: str = ROUTED_TABLE_PREFIX) -> str:
    return f"{prefix}{event_type}"


def default_routes(types: Iterable[str] = EVENT_TYPES) -> list[tuple[str, str]]:
    return [(t, routed_table_name(t)) for t in types]


def routes_from_table(targets: DataFrame) -> list[tuple[str, str]]:
    """(event_type, table_name) pairs from a route table with those columns."""
    rows = targets.select("event_type", "table_name").limit(MAX_ROUTES + 1).collect()
    if len(rows) > MAX_ROUTES:
        raise ValueError(f"route table has more than {MAX_ROUTES} rows")
    return [(r.event_type, r.table_name) for r in rows]


def filter_event_type(df: DataFrame, event_type: str) -> DataFrame:
    """Rows whose stored event_type equals ``event_type`` exactly."""
    return df.filter(F.col("event_type") == F.lit(event_type))


def route_name(routes: Sequence[tuple[str, str]]) -> Column:
    """The routed table name of a row, NULL when its type has no route."""
    expr: Column | None = None
    for event_type, table in routes:
        cond = F.col("event_type") == F.lit(event_type)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr if expr is not None else F.lit(None).cast("string")


def routed(df: DataFrame, routes: Sequence[tuple[str, str]], name: str = "table_name") -> DataFrame:
    """Every row with a route, tagged with its table name in front."""
    types = [t for t, _ in routes]
    tagged = df.filter(F.col("event_type").isin(types))
    return tagged.select(route_name(routes).alias(name), *[F.col(f"`{c}`") for c in df.columns])


def unrouted(df: DataFrame, routes: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows whose type has no route (a NULL type has none)."""
    types = [t for t, _ in routes]
    return df.filter(~F.coalesce(F.col("event_type").isin(types), F.lit(False)))
