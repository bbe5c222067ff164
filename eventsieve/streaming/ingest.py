"""Incremental ingest of landing files into the raw table.

Two flavours:

* :func:`start_plain_ingest` streams Parquet files with the contract as the
  schema through Spark's file source and file sink.  Use it when producers are
  known to match the contract; the rescue column is NULL on every row.
* :class:`LandingIngest` handles drift.  A ``binaryFile`` stream that selects
  only the path discovers new files (its checkpoint records which files were
  taken, so a rerun reads each file once).  Each micro-batch groups its files
  by schema, reads each group with its own schema, conforms it to the contract
  (see :mod:`eventsieve.operators.drift`) and writes the batch into its own
  folder of the raw table, replacing whatever an interrupted attempt of the
  same batch left there.  A replayed batch therefore never duplicates rows.

Schema evolution modes follow :data:`eventsieve.operators.drift.EVOLUTION_MODES`.
Under ``addNewColumns`` the widened contract is stored beside the checkpoint
before the stream stops with :class:`~eventsieve.operators.drift.NewFieldsError`;
the restarted stream reads it and carries on.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventsieve.operators import drift
from eventsieve.sources import files, textfiles
from eventsieve.sources.contract import RESCUE_COLUMN, with_rescue_column
from eventsieve.streaming import fsutil
from eventsieve.streaming.tables import MAX_FILE_AGE


def start_plain_ingest(
    spark: SparkSession,
    landing_dir: str,
    contract: T.StructType,
    table: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream contract-typed Parquet files into ``table`` (no inference)."""
    reader = spark.readStream.schema(contract).option("maxFileAge", MAX_FILE_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(landing_dir).withColumn(RESCUE_COLUMN, F.lit(None).cast("string"))
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .toTable(table.replace("`", ""))
    )


log = logging.getLogger(__name__)

# Files taken per micro-batch unless the caller says otherwise.  It bounds the
# paths a batch hands to the driver and the footers it groups by schema.
DEFAULT_MAX_FILES_PER_TRIGGER = 10_000

# Landing file formats the drift-aware ingest reads.
LANDING_FORMATS = ("parquet", "json", "csv")

# The fixed layout of Spark's binaryFile source; only ``path`` is ever read.
_BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class LandingIngest:
    """Drift-aware ingest of a landing folder into a raw-table folder."""

    def __init__(
        self,
        landing_dir: str,
        table_dir: str,
        checkpoint: str,
        contract: T.StructType,
        mode: str = drift.RESCUE,
        glob: str | None = None,
        max_files_per_trigger: int | None = None,
        rescue_column: str = RESCUE_COLUMN,
        on_batch_written: Callable[[int, int], None] | None = None,
        fmt: str = "parquet",
    ):
        if mode not in drift.EVOLUTION_MODES:
            raise ValueError(f"unknown evolution mode {mode!r}")
        if fmt not in LANDING_FORMATS:
            raise ValueError(f"unknown landing format {fmt!r}")
        self.fmt = fmt
        self.landing_dir = landing_dir
        self.table_dir = table_dir.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.base_contract = contract
        self.mode = mode
        self.glob = glob
        self.max_files_per_trigger = max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER
        self.rescue_column = rescue_column
        self.on_batch_written = on_batch_written

    # -- contract kept beside the checkpoint ---------------------------------

    @property
    def contract_dir(self) -> str:
        return self.checkpoint + "_contract"

    def current_contract(self, spark: SparkSession) -> T.StructType:
        """The contract in force: the last stored widening, else the base."""
        versions = fsutil.list_names(spark, self.contract_dir)
        numbered = sorted(int(v[1:]) for v in versions if v.startswith("v") and v[1:].isdigit())
        if not numbered:
            return self.base_contract
        text = spark.read.text(f"{self.contract_dir}/v{numbered[-1]}").first()[0]
        return T.StructType.fromJson(__import__("json").loads(text))

    def adopt_contract(self, spark: SparkSession, contract: T.StructType) -> None:
        """Let ``contract`` hold from now on, also for later sessions."""
        if self.current_contract(spark).json() != contract.json():
            self._store_contract(spark, contract)

    def _store_contract(self, spark: SparkSession, contract: T.StructType) -> None:
        versions = fsutil.list_names(spark, self.contract_dir)
        numbered = [int(v[1:]) for v in versions if v.startswith("v") and v[1:].isdigit()]
        nxt = max(numbered, default=0) + 1
        spark.createDataFrame([(contract.json(),)], "value string").coalesce(1).write.text(
            f"{self.contract_dir}/v{nxt}"
        )

    def table_schema(self, spark: SparkSession) -> T.StructType:
        return with_rescue_column(self.current_contract(spark), self.rescue_column)

    # -- the stream -----------------------------------------------------------

    def _read_groups(self, spark: SparkSession, paths: list[str]) -> list[tuple[DataFrame, T.StructType]]:
        """(rows as sent, their schema) per group of files sharing a layout."""
        if self.fmt == "parquet":
            return [(spark.read.schema(g.schema).parquet(*g.files), g.schema) for g in files.group_by_schema(spark, paths)]
        if self.fmt == "json":
            # Only the evolution modes need the batch's field names up front,
            # which for JSON means inferring them; rescue and none do not.
            if self.mode in (drift.FAIL_ON_NEW_COLUMNS, drift.ADD_NEW_COLUMNS):
                inferred = textfiles.json_rows(spark, paths).schema
                schema = T.StructType([f for f in inferred.fields if f.name != textfiles.CORRUPT_KEY])
            else:
                schema = T.StructType([])
            return [(textfiles.json_lines(spark, paths), schema)]
        return [(text, text.schema) for text in textfiles.csv_groups(spark, paths)]

    def conform_files(self, spark: SparkSession, paths: list[str]) -> DataFrame | None:
        """The batch's rows in the contract layout; raises before anything is
        written when the mode rejects new fields."""
        groups = self._read_groups(spark, paths) if paths else []
        if not groups:
            return None
        contract = self.current_contract(spark)
        if self.mode in (drift.FAIL_ON_NEW_COLUMNS, drift.ADD_NEW_COLUMNS):
            new: list[str] = []
            widened = contract
            for _, schema in groups:
                if self.mode == drift.ADD_NEW_COLUMNS:
                    widened = schema = drift.widen_contract(widened, schema)
                new += [p for p in drift.new_field_paths(schema, contract) if p not in new]
            if new:
                log.warning("landing carries fields the contract lacks: %s", ", ".join(new))
                if self.mode == drift.ADD_NEW_COLUMNS:
                    self._store_contract(spark, widened)
                raise drift.NewFieldsError(new, widened if self.mode == drift.ADD_NEW_COLUMNS else None)
        mode = drift.RESCUE if self.mode in (drift.FAIL_ON_NEW_COLUMNS, drift.ADD_NEW_COLUMNS) else self.mode
        if self.fmt == "csv":
            frames = [textfiles.conform_text(df, contract, self.rescue_column, mode) for df, _ in groups]
        elif self.fmt == "json":
            frames = [textfiles.conform_json_lines(df, contract, "value", self.rescue_column, mode) for df, _ in groups]
        else:
            frames = [drift.conform(df, contract, mode, self.rescue_column) for df, _ in groups]
        return files.union_all(frames)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Producers' names that differ only in case are different fields.  The
        # setting stays within this stream's own session.
        spark.conf.set("spark.sql.caseSensitive", "true")
        paths = [r.path for r in batch.select("path").collect()]
        rows = self.conform_files(spark, paths)
        if rows is None:
            return
        out_dir = f"{self.table_dir}/batch_id={batch_id}"
        log.info("ingest batch %d: %d files into %s", batch_id, len(paths), out_dir)
        rows.write.mode("overwrite").parquet(out_dir)
        if self.on_batch_written is not None:
            self.on_batch_written(batch_id, len(paths))

    def start(self, spark: SparkSession) -> StreamingQuery:
        reader = (
            spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("maxFileAge", MAX_FILE_AGE)
        )
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        paths = reader.load(self.landing_dir).select("path")
        return (
            paths.writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def run(self, spark: SparkSession) -> StreamingQuery:
        """Ingest everything landed so far, then stop."""
        q = self.start(spark)
        q.awaitTermination()
        return q

    def has_pending_batch(self, spark: SparkSession) -> bool:
        """True when a batch was planned but not committed (an interrupted run)."""
        return fsutil.pending_batches(spark, self.checkpoint)
