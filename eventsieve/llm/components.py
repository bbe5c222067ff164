"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.stored import stored


def connected_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame] = stored) -> DataFrame:
    """``(id, component)`` for every node of edges ``(a, b)``.

    A component is named by its smallest id.  Each round hangs every node's
    larger neighbours on its smallest one, then its smaller neighbours as well,
    until only stars are left; the number of rounds grows with the logarithm of
    the graph's size.  No edges give no rows.  ``keep`` stores the
    edges between rounds.
    """
    edges = keep(
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.filter("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        joined = large.join(least, "a")
        edges = keep(
            joined.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(least.select("a", "root"))
            .filter("a != b")
            .distinct()
        )
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if before == state:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
