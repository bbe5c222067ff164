"""Tables that are made of several folders.

A table begins as one folder that a stream appends to.  Maintenance (erasing,
repairing, merging small files) ends that: what is stored becomes *kept* parts,
each a folder that is never written again, and the streams begin new *live*
folders with new checkpoints.  So rows can be rewritten without a downstream
stream taking them for new ones, and rows that land later are taken once.

The list of kept parts is stored as an epoch.  An epoch counts from the moment
its list is written; until then everything reads the one before.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from eventsieve.streaming import fsutil


@dataclass(frozen=True)
class Part:
    """A folder of rows; ``nested`` if its files lie in folders of their own."""

    location: str
    nested: bool = False

    @property
    def options(self) -> dict[str, str]:
        return {"recursiveFileLookup": "true"} if self.nested else {}


@dataclass(frozen=True)
class Epoch:
    """The kept parts of every table.  Epoch 0 has none."""

    number: int
    kept: Mapping[str, Sequence[Part]]


def stored_epoch(spark: SparkSession, folder: str) -> Epoch:
    """The latest epoch whose list was written completely."""
    for number in sorted((int(n) for n in fsutil.list_names(spark, folder) if n.isdigit()), reverse=True):
        if fsutil.exists(spark, f"{folder}/{number}/_SUCCESS"):
            text = spark.read.option("wholetext", "true").text(f"{folder}/{number}").first()[0]
            kept = {table: [Part(**part) for part in parts] for table, parts in json.loads(text).items()}
            return Epoch(number, kept)
    return Epoch(0, {})


def store_epoch(spark: SparkSession, folder: str, epoch: Epoch) -> None:
    text = json.dumps({table: [asdict(part) for part in parts] for table, parts in epoch.kept.items()})
    rows = spark.createDataFrame([(text,)], "value string")
    rows.coalesce(1).write.mode("overwrite").text(f"{folder}/{epoch.number}")
