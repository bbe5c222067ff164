"""Rewriting the tables of a refresh while their streams go on.

Each function first brings all tables up to date, then writes new folders, and
at last begins a new epoch (see :mod:`eventsieve.streaming.parts`).  Readers see
a table as it was or as it is after; a run that dies before the end changed
nothing, and can be started again.

Folders that are replaced are not deleted.  ``<workspace>/epochs`` lists those
in use; remove the others when no reader needs them any more.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.operators import validation
from eventsieve.sources.contract import BAD_TABLE, GOOD_TABLE
from eventsieve.streaming import fsutil
from eventsieve.streaming.parts import Part
from eventsieve.streaming.refresh import Refresh

K = TypeVar("K")

FILE_BYTES = 128 << 20


def _for_each_table(r: Refresh, work: Callable[[str], K]) -> dict[str, K]:
    """``work(table)`` for all tables at once, as they do not depend on each other."""
    with ThreadPoolExecutor(len(r.spec.all_tables)) as pool:
        return dict(zip(r.spec.all_tables, pool.map(work, r.spec.all_tables)))


def _new_folder(r: Refresh, *names: str) -> str:
    return r.ws.path("rewritten", str(r.epoch.number + 1), *names)


@dataclass(frozen=True)
class Erased:
    parts: list[Part]
    rows_before: int
    rows_erased: int


def erase(r: Refresh, matches: Column) -> dict[str, Erased]:
    """Take the rows for which ``matches`` is true out of every table.

    Parts without such a row are kept as they are; the others are written anew.
    Rows that land later are not looked at.
    """
    r.settle()
    hit = F.coalesce(matches, F.lit(False))

    def rewrite(table: str) -> Erased:
        parts, rows, erased = [], 0, 0
        for i, part in enumerate(r.parts(table)):
            stored = r.read_part(table, part)
            n, hits = stored.agg(F.count(F.lit(1)), F.count_if(hit)).first()
            if 0 < hits < n:
                part = Part(_new_folder(r, table, str(i)))
                stored.filter(~hit).write.mode("overwrite").parquet(part.location)
            parts += [part] if hits < n else []
            rows, erased = rows + n, erased + hits
        return Erased(parts, rows, erased)

    found = _for_each_table(r, rewrite)
    if any(table.rows_erased for table in found.values()):
        r.begin_epoch({name: table.parts for name, table in found.items()})
    return found


def compact(r: Refresh, file_bytes: int = FILE_BYTES) -> None:
    """Merge small files, so that each table has about one for ``file_bytes``.

    Parts whose files are large enough on average stay as they are, unless the
    whole table fits into one file.
    """
    r.settle()

    def merge(table: str) -> tuple[list[Part], bool]:
        sizes = {}
        for part in r.parts(table):
            stored = r.read_part(table, part)
            files = len(stored.inputFiles())
            if files:
                sizes[part] = files, int(str(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        one_file = sum(size for _, size in sizes.values()) <= file_bytes
        small = [part for part, (files, size) in sizes.items() if one_file or size < files * file_bytes / 2]
        wanted = max(1, math.ceil(sum(sizes[part][1] for part in small) / file_bytes))
        if sum(sizes[part][0] for part in small) <= wanted:
            return list(sizes), False
        merged = Part(_new_folder(r, table, "merged"))
        rows = reduce(DataFrame.unionByName, (r.read_part(table, part) for part in small))
        rows.coalesce(wanted).write.mode("overwrite").parquet(merged.location)
        return [*(part for part in sizes if part not in small), merged], True

    merged = _for_each_table(r, merge)
    if any(changed for _, changed in merged.values()):
        r.begin_epoch({table: parts for table, (parts, _) in merged.items()})


def repair(r: Refresh, fix: Callable[[DataFrame], DataFrame], contract: T.StructType | None = None) -> DataFrame:
    """Apply ``fix`` to the quarantined rows and let those that pass the rules
    join the good table and the routed table of their type.

    With ``contract`` the tables follow that contract first.  Returns all rows
    that were in quarantine as ``fix`` left them, with their reason, null for
    those now good.  If none passes, no table changes.
    """
    r.settle()
    if contract is not None:
        r.ingest.adopt_contract(r.spark, contract)
        r.ensure_tables()
    fixed = validation.with_failure_reason(fix(r.table(BAD_TABLE).drop(validation.REASON_COLUMN)), r.spec.rules)
    # Numbers stand for the tables: 0 for quarantine, 1 for good rows without a
    # route.  Good rows are written once; both their tables read the same folder.
    number = F.when(F.col(validation.REASON_COLUMN).isNotNull(), 0)
    for i, (event_type, _) in enumerate(r.spec.routes, 2):
        number = number.when(F.col("event_type") == event_type, i)
    folder = _new_folder(r, "repaired")
    fixed.withColumn("destination", number.otherwise(1)).write.partitionBy("destination").mode("overwrite").parquet(folder)
    schema = r.table_schema(BAD_TABLE)
    written = {int(name.split("=")[1]): Part(f"{folder}/{name}") for name in fsutil.list_names(r.spark, folder) if "=" in name}
    if set(written) - {0}:
        kept = {table: r.parts(table) for table in r.spec.all_tables}
        kept[BAD_TABLE] = [written[0]] if 0 in written else []
        kept[GOOD_TABLE] += [part for n, part in written.items() if n]
        for i, (_, table) in enumerate(r.spec.routes, 2):
            kept[table] += [written[i]] if i in written else []
        r.begin_epoch(kept)
    return r.spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
