"""Named data-quality expectations: SQL predicates counted, never enforced.

Rows are kept whatever the outcome; the counts are the report.  A predicate
that evaluates to NULL counts as failed.  In batch all rules of a table are
counted in one aggregation (partial counts per partition, one tiny final
merge); on a stream the same counts are attached with ``observe`` and
reported per micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def passed_flag(predicate: str) -> Column:
    """True when the predicate holds; NULL results count as failures."""
    return F.coalesce(F.expr(predicate).cast("boolean"), F.lit(False))


def _agg_columns(rules: Mapping[str, str], prefix: str = "") -> list[Column]:
    cols = [F.count(F.lit(1)).alias(f"{prefix}__rows")]
    for i, (_, predicate) in enumerate(rules.items()):
        cols.append(F.count_if(passed_flag(predicate)).alias(f"{prefix}__passed_{i}"))
    return cols


def expectation_counts(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """One row per rule: rule_name, passed, failed (BIGINT).

    passed + failed equals the number of input rows, repeats included.
    """
    names = list(rules)
    agg = df.agg(*_agg_columns(rules))
    stack_args = ", ".join(f"'{n.replace(chr(39), chr(39) * 2)}', `__passed_{i}`" for i, n in enumerate(names))
    unpivoted = agg.selectExpr("`__rows`", f"stack({len(names)}, {stack_args}) AS (rule_name, passed)")
    return unpivoted.select(
        "rule_name",
        F.col("passed").cast("bigint").alias("passed"),
        (F.col("__rows") - F.col("passed")).cast("bigint").alias("failed"),
    )


def observe_expectations(df: DataFrame, name: str, rules: Mapping[str, str]) -> DataFrame:
    """Attach per-micro-batch pass counts to a stream (or a batch frame).

    The observation named ``name`` reports ``__rows`` and ``__passed_<i>`` per
    rule in the order of ``rules``; see :func:`metrics_to_rows`.
    """
    return df.observe(name, *_agg_columns(rules))


def metrics_to_rows(metrics: Mapping[str, int], rules: Mapping[str, str]) -> list[tuple[str, int, int]]:
    """(rule_name, passed, failed) from one observation's metrics."""
    total = int(metrics.get("__rows", 0))
    out = []
    for i, n in enumerate(rules):
        passed = int(metrics.get(f"__passed_{i}", 0))
        out.append((n, passed, total - passed))
    return out


def grouped_counts(
    df: DataFrame, group: str, rules_by_group: Mapping[str, Mapping[str, str]]
) -> dict[str, list[tuple[str, int, int]]]:
    """Per value of ``group`` named in ``rules_by_group``, (rule_name, passed,
    failed) for that group's rules, all from one grouped aggregation over
    ``df``.  A group with no rows reports zeros.  One row per group comes
    back, so this is for a handful of groups such as routed tables."""
    predicates = sorted({p for rules in rules_by_group.values() for p in rules.values()})
    index = {p: i for i, p in enumerate(predicates)}
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(passed_flag(p)).alias(f"__passed_{i}") for i, p in enumerate(predicates)
    ]
    found = {row[group]: row for row in df.groupBy(group).agg(*aggs).collect()}
    out: dict[str, list[tuple[str, int, int]]] = {}
    for key, rules in rules_by_group.items():
        row = found.get(key)
        total = int(row["__rows"]) if row is not None else 0
        out[key] = []
        for name, predicate in rules.items():
            passed = int(row[f"__passed_{index[predicate]}"]) if row is not None else 0
            out[key].append((name, passed, total - passed))
    return out
