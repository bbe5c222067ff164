"""File sources: contract reads, landing reads with drift rescue, JSON and CSV.

Landing files may each carry their own schema.  They are grouped by schema
(only paths and schemas reach the driver), each group is read with its own
schema, conformed to the contract by :func:`eventsieve.operators.drift.conform`
and the groups are unioned by name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventsieve.operators.drift import RESCUE, conform
from eventsieve.sources.contract import RESCUE_COLUMN

K = TypeVar("K")

# File schemas are looked up by this many threads at once.
LOOKUP_THREADS = 32

# Where Spark keeps its own schema in the footer of a Parquet file.
SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


def read_with_contract(spark: SparkSession, paths: Sequence[str], contract: T.StructType) -> DataFrame:
    """Read Parquet files with the contract as the schema, no inference.

    Every row has exactly the contract's columns; a field a file lacks reads
    as NULL and fields the contract lacks are not read at all.
    """
    return spark.read.schema(contract).parquet(*paths)


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> list[str]:
    """Data files under ``root`` (recursively), optionally filtered by a glob
    on the file name.  Only the listing is read, never file contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return [r.path for r in reader.load(root).select("path").collect()]


def look_up(describe: Callable[[str], K], files: Sequence[str]) -> dict[str, K]:
    """``describe(file)`` for every file, many at a time."""
    with ThreadPoolExecutor(LOOKUP_THREADS) as pool:
        return dict(zip(files, pool.map(describe, files)))


def parquet_layout(spark: SparkSession, path: str) -> str:
    """The schema in a Parquet file's footer, as text; a folder gives its path.

    Only the footer is read, by Hadoop's own reader: any storage that the
    cluster is configured for works, and no Spark job is started.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    status = place.getFileSystem(conf).getFileStatus(place)
    if status.isDirectory():
        return path
    parquet = jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromStatus(status, conf))
    try:
        meta = reader.getFileMetaData()
        return f"{meta.getSchema()}{meta.getKeyValueMetaData().get(SPARK_SCHEMA_KEY)}"
    finally:
        reader.close()


@dataclass
class SchemaGroup:
    schema: T.StructType
    files: list[str] = field(default_factory=list)


def group_by_schema(spark: SparkSession, files: Sequence[str]) -> list[SchemaGroup]:
    """Group Parquet files that share one schema.  Spark itself reads the schema
    of only one file of each layout."""
    layouts: dict[str, list[str]] = {}
    for file, layout in look_up(lambda f: parquet_layout(spark, f), files).items():
        layouts.setdefault(layout, []).append(file)
    groups: dict[str, SchemaGroup] = {}
    for members in layouts.values():
        schema = spark.read.parquet(members[0]).schema
        groups.setdefault(schema.json(), SchemaGroup(schema)).files.extend(members)
    return list(groups.values())


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_landing(
    spark: SparkSession,
    files: Sequence[str],
    contract: T.StructType,
    mode: str = RESCUE,
    rescue_column: str | None = RESCUE_COLUMN,
) -> DataFrame:
    """Batch read of Parquet landing files into the contract layout with drift
    handled per ``mode`` (see :func:`eventsieve.operators.drift.conform`)."""
    groups = group_by_schema(spark, files)
    if not groups:
        empty = spark.createDataFrame([], contract)
        return conform(empty, contract, mode, rescue_column)
    return union_all(
        conform(spark.read.schema(g.schema).parquet(*g.files), contract, mode, rescue_column) for g in groups
    )


def scan_json(spark: SparkSession, path: str) -> DataFrame:
    """Records from JSON array files (one array of objects per file), types
    inferred: whole numbers BIGINT, other numbers DOUBLE, text STRING."""
    return spark.read.option("multiLine", "true").json(path)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header; every column a STRING and an empty cell ``''``.

    Quoted values may hold commas, quotes and line breaks.
    """
    df = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .csv(path)
    )
    return df.na.fill("")
