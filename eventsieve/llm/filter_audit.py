"""How filters interact: what each removes, in every order they could run in.

Documents are counted by part and by the set of filters that they fail.  Each
part's counts become a decision diagram: a level for each filter, an edge for
documents that pass it and one for those that fail, and on every node how many
documents reach it.  Swapping two neighbouring levels changes their order
without counting anything anew, and one such swap after another visits all
orders.  The path on which every filter passes gives an order's steps: what
leaves it at a level is what that filter removes there.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

Counts = tuple[int, ...]

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long,"
    " unique_fails long, good_lost long, toxic_lost long, shapley long"
)


class Node:
    """Documents that reach it, and where those go that pass and that fail."""

    __slots__ = ("total", "passed", "failed")

    def __init__(self, total: Counts, passed: Node | None = None, failed: Node | None = None) -> None:
        self.total, self.passed, self.failed = total, passed or self, failed or self


class Diagram:
    """A decision diagram of failure sets with their counts.

    ``cells`` has the counts of each set, a number with bit ``i`` for filter
    ``i``.  Equal parts of a level are one node; ``empty`` stands for all parts
    without documents.
    """

    def __init__(self, cells: Mapping[int, Counts], size: int) -> None:
        self.order = list(range(size))
        self.empty = Node(tuple(0 for _ in next(iter(cells.values()))))
        self.levels: list[dict[tuple[Node, Node], Node]] = [{} for _ in range(size)]
        leaves = {counts: Node(counts) for counts in cells.values() if any(counts)}

        def build(level: int, failed: int) -> Node:
            if level == size:
                return leaves.get(cells.get(failed), self.empty)
            return self._node(self.levels[level], build(level + 1, failed), build(level + 1, failed | 1 << level))

        self.root = build(0, 0)

    def _node(self, level: dict[tuple[Node, Node], Node], passed: Node, failed: Node) -> Node:
        if passed is failed is self.empty:
            return self.empty
        if (passed, failed) not in level:
            total = tuple(map(sum, zip(passed.total, failed.total)))
            level[passed, failed] = Node(total, passed, failed)
        return level[passed, failed]

    def swap(self, i: int) -> None:
        """Exchange level ``i`` and the next.  Nodes above stay as they are."""
        upper, lower = {}, {}
        for node in self.levels[i].values():
            passed, failed = node.passed, node.failed
            node.passed = self._node(lower, passed.passed, failed.passed)
            node.failed = self._node(lower, passed.failed, failed.failed)
            upper[node.passed, node.failed] = node
        self.levels[i : i + 2] = upper, lower
        self.order[i], self.order[i + 1] = self.order[i + 1], self.order[i]

    def steps(self) -> Iterator[tuple[int, Counts, Counts, Counts]]:
        """In order, each filter with what it removes, what fails it alone, and
        what is left."""
        node = self.root
        for level, name in enumerate(self.order):
            alone = reduce(lambda at, _: at.passed, self.order[level + 1 :], node.failed)
            yield name, node.failed.total, alone.total, node.passed.total
            node = node.passed


def plain_changes(n: int) -> Iterator[int]:
    """Which neighbours to swap, one pair after another, to see all orders of n
    things: the last one wanders through each order of the others."""
    others, leftwards = plain_changes(n - 1) if n > 1 else iter(()), True
    while n > 1:
        yield from range(n - 2, -1, -1) if leftwards else range(n - 1)
        change = next(others, None)
        if change is None:
            return
        yield change + leftwards
        leftwards = not leftwards


def all_steps(cells: Mapping[int, Counts], names: Sequence[str]) -> list[tuple]:
    """``(order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley)`` for every order of the filters and every step."""
    diagram = Diagram(cells, len(names))
    orders = [(tuple(diagram.order), list(diagram.steps()))]
    for place in plain_changes(len(names)):
        diagram.swap(place)
        orders.append((tuple(diagram.order), list(diagram.steps())))
    failing, summed = [0] * len(names), [0] * len(names)
    for order, steps in orders:
        failing[order[0]] = steps[0][1][0]
        for name, removed, _, _ in steps:
            summed[name] += removed[0]
    return [
        ("".join(names[i] for i in order), step, kept[0], removed[0], failing[i] - removed[0], alone[0], *removed[1:], summed[i])
        for order, steps in orders
        for step, (i, removed, alone, kept) in enumerate(steps, 1)
    ]


def audit(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """:data:`STEPS` for every part, order of the filters and step.

    ``cells`` has, once for each part and failure set, ``part, failed, n, good,
    toxic``.  A part has at most ``2 ** len(names)`` of them.
    """

    def steps(part: pd.DataFrame) -> pd.DataFrame:
        counts = {row.failed: (row.n, row.good, row.toxic) for row in part.itertuples()}
        rows = [(part["part"].iloc[0], *row) for row in all_steps(counts, names)]
        return pd.DataFrame(rows, columns=[column.split()[0] for column in STEPS.split(",")])

    return cells.groupBy("part").applyInPandas(steps, STEPS)


def text_failures(text: str | Column) -> list[Column]:
    """Whether a text is too short, repeats its words too often, has too many
    capitals, or holds signs of mark-up.  A null text reads as an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The cells of :func:`audit` for ``docs (doc_id, text, lang)``, by language.

    The failures are those of :func:`text_failures`, and last whether a smaller
    ``doc_id`` has the same text.  Rows of one ``doc_id`` do not count as each
    other's copies, and a row without one is nobody's.  ``labels (doc_id,
    quality, toxic)`` tell which documents count as good and toxic; a document
    is either if any of its labels says so.

    Copies are counted together before anything is compared, so a text that
    very many documents share is a few rows.
    """
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures("text"))), F.lit(0))
    same = F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), same.alias("same"), bits.alias("failed"))
    said = lambda label: F.coalesce(F.max(F.col(label) == 1), F.lit(False)).cast("int").alias(label)
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(said("quality"), said("toxic"))
    rows = rows.join(known, "doc_id", "left").na.fill(0, ["quality", "toxic"])
    kinds = ("same", "part", "failed", "quality", "toxic")
    copies = (
        rows.groupBy("doc_id", *kinds).agg(F.count("*").alias("n"))
        .groupBy(*kinds).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    )
    smallest = F.min("first.doc_id").over(W.partitionBy("same"))
    fresh = F.when(F.col("same").isNull(), F.col("n")).when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    repeated = 1 << len(text_failures("text"))
    both = F.array(
        F.struct("failed", F.col("fresh").alias("n")),
        F.struct((F.col("failed") + repeated).alias("failed"), (F.col("n") - F.col("fresh")).alias("n")),
    )
    return (
        copies.withColumn("fresh", fresh).select("part", "quality", "toxic", F.inline(both)).filter("n > 0")
        .groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("quality")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )
