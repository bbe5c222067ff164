"""Tables that hold one row per key, brought up to date by a stream.

Rows lie in buckets by a hash of their key.  Each micro-batch writes a new
version of the buckets whose keys it changes and leaves the others alone.  A
bucket's current rows are those of the latest complete version that has it, so
readers never see half a change, and a batch that runs again replaces its own
version.  Every few versions all buckets are written, so readers look at few
folders.

Choose the number of buckets so that one holds some hundred megabytes; it stays
the same for the life of a table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.streaming import fsutil

#: Every so many versions hold all buckets.
WHOLE_EVERY = 16


class BucketVersions:
    """Rows in buckets, each bucket in its latest version; ``columns`` is DDL."""

    def __init__(self, spark: SparkSession, location: str, columns: str) -> None:
        self.spark, self.location, self.schema = spark, location.rstrip("/"), T.StructType.fromDDL(columns)

    def buckets(self, before: int | None = None) -> dict[int, str]:
        """Every bucket's current folder, or the one before a version."""
        names = [name.split("-") for name in fsutil.list_names(self.spark, self.location) if "-" in name]
        found: dict[int, str] = {}
        for number, kind in sorted(((int(n), kind) for n, kind in names), reverse=True):
            folder = f"{self.location}/{number}-{kind}"
            if (before is not None and number >= before) or not fsutil.exists(self.spark, f"{folder}/_SUCCESS"):
                continue
            for name in fsutil.list_names(self.spark, folder):
                if name.startswith("bucket="):
                    found.setdefault(int(name.removeprefix("bucket=")), f"{folder}/{name}")
            if kind == "whole":
                break
        return found

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """All current rows, or those of some buckets' folders."""
        folders = list(self.buckets().values()) if folders is None else list(folders)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write(self, rows: DataFrame, version: int, whole: bool) -> DataFrame:
        """Store a version, ``whole`` if it has all buckets; returns its rows with
        their ``bucket``."""
        folder = f"{self.location}/{version}-{'whole' if whole else 'part'}"
        rows.write.partitionBy("bucket").mode("overwrite").parquet(folder)
        return self.spark.read.schema(T.StructType([*self.schema, T.StructField("bucket", T.IntegerType())])).parquet(folder)


class KeyedTable(BucketVersions):
    """One row per ``key``: the greatest, compared column by column in their
    order.  NULL is less than any value."""

    def __init__(self, spark: SparkSession, location: str, columns: str, key: str, buckets: int = 64) -> None:
        super().__init__(spark, location, columns)
        self.key, self.count = key, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.count)).cast("int").alias("bucket")

    def _reduced(self, rows: DataFrame) -> DataFrame:
        others = [name for name in self.schema.fieldNames() if name != self.key]
        best = rows.groupBy("bucket", self.key).agg(F.max(F.struct(*others)).alias("best"))
        return best.select("bucket", self.key, "best.*")

    def merge(self, batch: DataFrame, version: int) -> tuple[DataFrame, bool]:
        """Take a micro-batch in; returns the buckets written and whether these
        are all.

        The batch is reduced to one row per key before it meets stored rows, so
        a key on very many rows costs no more than any other.
        """
        current = self.buckets(before=version)
        changes = batch.select(self._bucket(), *self.schema.fieldNames())
        whole = not current or version % WHOLE_EVERY == 0
        touched = set(current) if whole else {row.bucket for row in changes.select("bucket").distinct().collect()}
        rows = self._reduced(changes)
        folders = [folder for bucket, folder in current.items() if bucket in touched]
        if folders:
            rows = self.read(folders).select(self._bucket(), "*").unionByName(rows)
        merged = self._reduced(rows.repartition("bucket"))
        return self.write(merged, version, whole), whole
