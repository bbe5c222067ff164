"""Small file-system queries through Hadoop's FileSystem, so that any storage
the cluster is configured for (HDFS, object stores, local) works the same."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    return [int(n) for n in list_names(spark, path) if n.isdigit()]


def pending_batches(spark: SparkSession, checkpoint: str) -> bool:
    """True when a stream's checkpoint has a planned batch with no commit."""
    planned = _batch_ids(spark, checkpoint.rstrip("/") + "/offsets")
    done = _batch_ids(spark, checkpoint.rstrip("/") + "/commits")
    return bool(planned) and max(planned) > max(done, default=-1)


def copy_file(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one file (used to land files into a landing folder)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sfs, spath = _fs_and_path(spark, src)
    dfs, dpath = _fs_and_path(spark, dst)
    jvm.org.apache.hadoop.fs.FileUtil.copy(sfs, spath, dfs, dpath, False, conf)
