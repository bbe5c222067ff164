"""Intermediate tables in the cluster's shared folder, and joins that pick
their way by a counted size."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.streaming.workspace import shared_root

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 << 20

#: Spark's setting to delete a query's shuffle files as soon as the query ends.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under ``spark.checkpoint.dir``.

    Later steps read the stored rows, also after executors were lost.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a Parquet table in the shared folder.

    Unlike :func:`stored` it takes up no more disk than its rows: the shuffle
    files behind it, and those of earlier steps, can go.
    """
    return _written(df, f"{shared_root(df.sparkSession)}/step-{uuid.uuid4().hex}")


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of a query go when it ends."""
    before = spark.conf.get(DELETE_SHUFFLES, "false")
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with shuffles_deleted(spark):
        df.write.parquet(path)
    release_shuffles(spark)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that later steps need only within a ``with`` block; their folder goes at its end."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder = spark, f"{shared_root(spark)}/scratch-{uuid.uuid4().hex}"
        self.tables = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def written(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        return _written(df, f"{self.folder}/{self.tables}")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so when the driver collects the garbage of their plans, which by
    itself may take half an hour.
    """
    spark.sparkContext._jvm.System.gc()


def small(df: DataFrame) -> DataFrame:
    """Hint to broadcast a stored table of numbers if it has few enough rows.

    A larger one joins by a shuffle; the result is the same.
    """
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def light(df: DataFrame, column: str) -> DataFrame:
    """Hint to broadcast a stored table with one wide binary column if it is
    at most ``BROADCAST_BYTES``, with 512 bytes for the rest of each row.

    A heavier one joins by a shuffle; the result is the same.
    """
    size = df.agg(F.sum(F.octet_length(column) + 512)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
