"""Propose contract fields from the values that drift rescue kept."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUES = "array<struct<path: string, type: string>>"


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def _type_of(value: object) -> str:
    if isinstance(value, bool):
        return "BOOLEAN"
    if isinstance(value, int):
        return "BIGINT" if -(1 << 63) <= value < 1 << 63 else "DOUBLE"
    return "DOUBLE" if isinstance(value, float) else "STRING"


def scalar_types(text: str | None) -> list[tuple[str, str]]:
    """Every distinct ``(path, type)`` of the scalars in a rescue object.

    Places in arrays are written ``[]``.  JSON nulls say nothing, and text that
    is not a JSON object has no paths.
    """
    try:
        # Objects become tuples of pairs, so that a repeated key hides nothing.
        found = json.loads(text or "", object_pairs_hook=tuple, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return []
    if not isinstance(found, tuple):
        return []
    types, left = set(), [(re.sub(r"\[[0-9]+\]", "[]", key), value) for key, value in found]
    while left:
        path, value = left.pop()
        if isinstance(value, tuple):
            left += [(f"{path}.{key}", inner) for key, inner in value]
        elif isinstance(value, list):
            left += [(f"{path}[]", inner) for inner in value]
        elif value is not None:
            types.add((path, _type_of(value)))
    return sorted(types)


def _rescued_types(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(lambda text: [{"path": path, "type": kind} for path, kind in scalar_types(text)])


def narrowest(types: Column) -> Column:
    """The narrowest type that fits all of an array of type names."""
    only = lambda *names: F.size(F.array_except(types, F.array(*map(F.lit, names)))) == 0
    return (
        F.when(only("BOOLEAN"), "BOOLEAN").when(only("BIGINT"), "BIGINT").when(only("BIGINT", "DOUBLE"), "DOUBLE").otherwise("STRING")
    )


def proposed_fields(rescued: DataFrame, column: str, contract: DataFrame) -> DataFrame:
    """``(path, contract_type, proposed_type, n_rows)`` for every rescued path.

    ``contract`` has ``path`` and ``data_type``.  Equal rescue texts are read
    once, however many rows carry them.
    """
    texts = rescued.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    values = texts.select("n", column, F.inline(F.pandas_udf(_rescued_types, VALUES)(column)))
    # A text may hold several types at one path; its rows count once.
    once = values.groupBy(column, "path").agg(F.first("n").alias("n"), F.collect_set("type").alias("types"))
    paths = once.groupBy("path").agg(F.sum("n").alias("n_rows"), F.array_distinct(F.flatten(F.collect_set("types"))).alias("types"))
    known = contract.select("path", F.col("data_type").alias("contract_type"))
    all_types = F.when(F.col("contract_type").isNull(), F.col("types")).otherwise(F.array_append("types", F.col("contract_type")))
    return paths.join(known, "path", "left").select("path", "contract_type", narrowest(all_types).alias("proposed_type"), "n_rows")
