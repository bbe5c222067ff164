"""Row validation: required columns, required nested paths and drift.

A row is valid when every required top-level column is non-null, every
required dotted path is non-null (a NULL ancestor fails the path) and, when
the input has the rescue column, that column is NULL.  Only nullness is
checked: empty strings, unparseable times and unknown types are valid.

Rules are resolved against the input's schema with exact, case-sensitive
names.  A required column or path that the schema does not have fails every
row with the reason ``<name> is missing``, which ranks below every other
reason.  Among the other checks, taken in the order columns, paths, drift,
the *last* failing one gives the reason, so drift outranks everything.

All checks are built-in column expressions: in batch they fuse into one
code-generated filter over the scan, and they work unchanged on streams.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.sources.contract import REQUIRED_COLUMNS, REQUIRED_PATHS, RESCUE_COLUMN

log = logging.getLogger(__name__)

DRIFT_REASON = "schema drift detected (rescued data present)"
REASON_COLUMN = "_validation_error"


@dataclass(frozen=True)
class ValidationRules:
    """Which checks to run.  An empty tuple turns that kind of check off."""

    required_columns: tuple[str, ...] = REQUIRED_COLUMNS
    required_paths: tuple[str, ...] = REQUIRED_PATHS
    rescue_column: str | None = RESCUE_COLUMN

    @classmethod
    def of(cls, required_columns=(), required_paths=(), rescue_column=None) -> "ValidationRules":
        return cls(tuple(required_columns), tuple(required_paths), rescue_column)


@dataclass(frozen=True)
class _Check:
    ok: Column  # never NULL
    reason: str
    missing: bool


def _field(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _resolve_path(schema: T.StructType, path: str) -> Column | None:
    """Column for a dotted path through structs, by exact names; None if the
    schema does not have it."""
    parts = path.split(".")
    dt: T.DataType = schema
    expr: Column | None = None
    for part in parts:
        if not isinstance(dt, T.StructType) or part not in dt.fieldNames():
            return None
        dt = dt[part].dataType
        expr = _field(part) if expr is None else expr.getField(part)
    return expr


def _rule_checks(schema: T.StructType, rules: ValidationRules) -> list[_Check]:
    names = set(schema.fieldNames())
    checks: list[_Check] = []
    for c in rules.required_columns:
        if c in names:
            checks.append(_Check(_field(c).isNotNull(), f"{c} is null", False))
        else:
            log.warning("required column %r is not in the schema; every row fails", c)
            checks.append(_Check(F.lit(False), f"{c} is missing", True))
    for p in rules.required_paths:
        expr = _resolve_path(schema, p)
        if expr is not None:
            checks.append(_Check(expr.isNotNull(), f"{p} is null", False))
        else:
            log.warning("required path %r is not in the schema; every row fails", p)
            checks.append(_Check(F.lit(False), f"{p} is missing", True))
    if rules.rescue_column and rules.rescue_column in names:
        checks.append(_Check(_field(rules.rescue_column).isNull(), DRIFT_REASON, False))
    return checks


def validity_flag(df: DataFrame, rules: ValidationRules = ValidationRules()) -> Column:
    """One boolean per row, never NULL: true when every check passes."""
    checks = _rule_checks(df.schema, rules)
    if not checks:
        return F.lit(True)
    return reduce(lambda a, b: a & b, (c.ok for c in checks))


def failure_reason(df: DataFrame, rules: ValidationRules = ValidationRules()) -> Column:
    """The rejection reason of a row, NULL when the row is valid."""
    checks = _rule_checks(df.schema, rules)
    # Missing names rank lowest, then each present check in order; later
    # checks wrap earlier ones, so the last failing check wins.
    ordered = [c for c in checks if c.missing] + [c for c in checks if not c.missing]
    reason: Column = F.lit(None).cast("string")
    for c in ordered:
        reason = F.when(~c.ok, F.lit(c.reason)).otherwise(reason)
    return reason


def flag_valid(df: DataFrame, rules: ValidationRules = ValidationRules(), name: str = "is_valid") -> DataFrame:
    return df.withColumn(name, validity_flag(df, rules))


def with_failure_reason(
    df: DataFrame, rules: ValidationRules = ValidationRules(), name: str = REASON_COLUMN
) -> DataFrame:
    return df.withColumn(name, failure_reason(df, rules))


def split_valid(df: DataFrame, rules: ValidationRules = ValidationRules()) -> tuple[DataFrame, DataFrame]:
    """(good, bad): two lazy plans over the same input, both with the input's
    own columns.  The good and bad rows partition the input as multisets.

    The filters use the check expression itself rather than a helper column,
    so an input column of any name is left untouched.
    """
    ok = validity_flag(df, rules)
    return df.filter(ok), df.filter(~ok)


def quarantine(df: DataFrame, rules: ValidationRules = ValidationRules()) -> DataFrame:
    """The invalid rows with their reason appended as ``_validation_error``."""
    ok = validity_flag(df, rules)
    return df.filter(~ok).withColumn(REASON_COLUMN, failure_reason(df, rules))


def good_rows(df: DataFrame, rules: ValidationRules = ValidationRules()) -> DataFrame:
    return df.filter(validity_flag(df, rules))
