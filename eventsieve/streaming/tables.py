"""Named streaming tables: create with a comment, append from a stream, read
incrementally.

Tables are external Parquet tables in a workspace.  Streams append through
Spark's file sink, whose commit log makes each micro-batch visible exactly
once, and downstream streams read them with ``readStream.table``, resuming
after the last processed commit from their own checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventsieve.streaming.workspace import Workspace


def table_exists(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified.replace("`", ""))


def create_table(
    spark: SparkSession,
    ws: Workspace,
    name: str,
    schema: T.StructType,
    comment: str,
    options: Mapping[str, str] | None = None,
    location: str | None = None,
) -> str:
    """Create (if absent) an external Parquet table with a comment, by default
    in the workspace's folder for it."""
    qualified = ws.table(name)
    if not table_exists(spark, qualified):
        spark.catalog.createTable(
            qualified.replace("`", ""),
            path=location or ws.table_location(name),
            source="parquet",
            schema=schema,
            description=comment,
            **dict(options or {}),
        )
    return qualified


def replace_table_schema(
    spark: SparkSession, ws: Workspace, name: str, schema: T.StructType, comment: str, options=None, location=None
) -> str:
    """Re-register an external table over the same files with a wider schema.

    Dropping an external table keeps its files, so this only changes what
    readers see: rows written before the change read NULL in the new fields.
    """
    qualified = ws.table(name)
    if table_exists(spark, qualified):
        spark.sql(f"DROP TABLE {qualified}")
    return create_table(spark, ws, name, schema, comment, options, location)


def create_union_view(spark: SparkSession, qualified: str, members: Sequence[str], schema: T.StructType, comment: str) -> None:
    """Let ``qualified`` read all rows of the member tables.  It may have been a
    table before, whose files stay."""
    if table_exists(spark, qualified) and spark.catalog.getTable(qualified.replace("`", "")).tableType != "VIEW":
        spark.sql(f"DROP TABLE {qualified}")
    columns = ", ".join("`" + name.replace("`", "``") + "`" for name in schema.fieldNames())
    union = " UNION ALL ".join(f"SELECT {columns} FROM {member}" for member in members)
    text = comment.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} COMMENT '{text}' AS {union}")


def table_comment(spark: SparkSession, qualified: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    for r in rows:
        if r.col_name == "Comment":
            return r.data_type
    return None


# How old a file may be, relative to the newest file a stream has taken, and
# still be picked up.  Spark's default of seven days would skip older files
# left behind by a bounded batch size, and files copied with their old dates.
# A century reaches back before 1970; the price is that the source remembers
# every file name it has taken.
MAX_FILE_AGE = "36500d"


def stream_table(spark: SparkSession, qualified: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An upstream table as a stream: each appended row is seen once."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.table(qualified)


def append_stream(
    df: DataFrame, qualified: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Start appending a stream to a table; one checkpoint per table."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.toTable(qualified.replace("`", ""))


def observed_metrics(query: StreamingQuery) -> list[tuple[int, str, dict]]:
    """(batch_id, observation name, metrics) for each recent micro-batch."""
    out = []
    for p in query.recentProgress:
        batch = p["batchId"] if isinstance(p, dict) else p.batchId
        metrics = p.get("observedMetrics", {}) if isinstance(p, dict) else (p.observedMetrics or {})
        for name, row in metrics.items():
            values = row.asDict() if hasattr(row, "asDict") else dict(row)
            out.append((int(batch), name, values))
    return out
