"""Refresh of the nine streaming tables, layer by layer.

::

    landing files ─► bronze_raw_events ─┬─► silver_bad_records  (+ _validation_error)
                                        └─► silver_good_records ─► silver_event_<type> …

Each table has its own streaming query and checkpoint.  A refresh runs every
selected query with ``availableNow``: it takes only what its upstream has
appended since its last commit and stops when drained, so an idle rerun adds
nothing.  Queries of one layer run concurrently; a layer starts when the one
above has finished.  Refreshing a subset of tables starts only their queries.

Expectations are counted on every guarded table with ``observe`` and kept
per micro-batch in an expectation log, as a pipeline runtime's event log
would; rows are never dropped for them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.operators import expectations, routing, validation
from eventsieve.operators.drift import RESCUE
from eventsieve.operators.validation import REASON_COLUMN, ValidationRules
from eventsieve.sources.contract import (
    BAD_TABLE,
    BRONZE_TABLE,
    DEFAULT_EXPECTATIONS,
    GOOD_TABLE,
    retail_event_contract,
)
from eventsieve.streaming import fsutil, tables
from eventsieve.streaming.ingest import DEFAULT_MAX_FILES_PER_TRIGGER, LandingIngest, start_plain_ingest
from eventsieve.streaming.parts import Epoch, Part, store_epoch, stored_epoch
from eventsieve.streaming.workspace import Workspace

log = logging.getLogger(__name__)

_LOG_SCHEMA = "table_name string, batch_id bigint, rule_name string, passed bigint, failed bigint"
# Micro-batches are numbered anew in each epoch of the tables.
_STORED_LOG_SCHEMA = _LOG_SCHEMA + ", epoch int"


@dataclass
class PipelineSpec:
    """What the nine tables are: contract, rules, routes and expectations."""

    contract: T.StructType = field(default_factory=retail_event_contract)
    rules: ValidationRules = field(default_factory=ValidationRules)
    routes: Sequence[tuple[str, str]] = field(default_factory=routing.default_routes)
    expectations: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    mode: str = RESCUE
    plain_ingest: bool = False
    landing_format: str = "parquet"
    # One streaming query fills every routed table from a single scan of the
    # good table (instead of one query and one scan per routed table).  The
    # routed tables then share one checkpoint and refresh together.
    shared_route_scan: bool = False
    # Likewise one query fills the good and bad tables from one scan of the
    # raw table; they then share a checkpoint and refresh together.
    shared_split_scan: bool = False

    def rules_for(self, table: str) -> Mapping[str, str]:
        return self.expectations.get(table) or DEFAULT_EXPECTATIONS

    @property
    def routed_tables(self) -> list[str]:
        return [t for _, t in self.routes]

    @property
    def all_tables(self) -> list[str]:
        return [BRONZE_TABLE, GOOD_TABLE, BAD_TABLE, *self.routed_tables]


class Refresh:
    """The nine-table pipeline bound to a landing folder and a workspace."""

    def __init__(
        self,
        spark: SparkSession,
        ws: Workspace,
        landing_dir: str,
        spec: PipelineSpec | None = None,
        glob: str | None = None,
        max_files_per_trigger: int | None = None,
        on_batch_written: Callable[[int, int], None] | None = None,
        downstream_files_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.downstream_files_per_trigger = downstream_files_per_trigger
        self.ws = ws
        self.landing_dir = landing_dir
        self.spec = spec or PipelineSpec()
        self.glob = glob
        self.max_files_per_trigger = max_files_per_trigger
        self.ingest = LandingIngest(
            landing_dir,
            ws.table_location(BRONZE_TABLE),
            ws.checkpoint(BRONZE_TABLE),
            self.spec.contract,
            mode=self.spec.mode,
            glob=glob,
            max_files_per_trigger=max_files_per_trigger,
            on_batch_written=on_batch_written,
            fmt=self.spec.landing_format,
        )
        self.epoch = Epoch(0, {})
        self._find_epoch()

    # -- parts (see eventsieve.streaming.parts) ----------------------------------

    def _find_epoch(self) -> None:
        self.epoch = stored_epoch(self.spark, self.ws.path("epochs"))
        self.ingest.table_dir = self.live_location(BRONZE_TABLE)

    def live_name(self, table: str) -> str:
        """The catalog name of what the table's stream appends to."""
        return f"{table}__live_{self.epoch.number}" if self.epoch.number else table

    def live_location(self, table: str) -> str:
        return self.ws.path("live", str(self.epoch.number), table) if self.epoch.number else self.ws.table_location(table)

    def checkpoint(self, name: str) -> str:
        """The checkpoint of a stream that reads one of the tables."""
        return self.ws.checkpoint(f"{name}__{self.epoch.number}" if self.epoch.number else name)

    def _live_part(self, table: str) -> Part:
        nested = (
            (table == BRONZE_TABLE and not self.spec.plain_ingest)
            or (table in self.spec.routed_tables and self.spec.shared_route_scan)
            or (table in (GOOD_TABLE, BAD_TABLE) and self.spec.shared_split_scan)
        )
        return Part(self.live_location(table), nested)

    def parts(self, table: str) -> list[Part]:
        """All folders that hold the table's rows."""
        return [*self.epoch.kept.get(table, ()), self._live_part(table)]

    def read_part(self, table: str, part: Part) -> DataFrame:
        return self.spark.read.schema(self.table_schema(table)).options(**part.options).parquet(part.location)

    def begin_epoch(self, kept: Mapping[str, Sequence[Part]]) -> None:
        """Let the tables consist of these parts and of what lands from now on.

        All streams must have taken in all that is stored; see :meth:`settle`.
        """
        if self.spec.plain_ingest:
            raise ValueError("tables of a plain ingest cannot be rewritten; use the drift-aware one")
        store_epoch(self.spark, self.ws.path("epochs"), Epoch(self.epoch.number + 1, kept))
        self.ensure_tables()

    def settle(self) -> None:
        """Bring every table up to date with the raw one."""
        self.refresh([t for t in self.spec.all_tables if t != BRONZE_TABLE])

    # -- tables ----------------------------------------------------------------

    def _comment(self, table: str) -> str:
        if table == BRONZE_TABLE:
            return "Raw events from the landing folder, typed by the contract, drift in _rescued_data."
        if table == GOOD_TABLE:
            return "Raw events that pass every validation check."
        if table == BAD_TABLE:
            return "Raw events that fail a validation check, with _validation_error."
        event_type = next((t for t, name in self.spec.routes if name == table), table)
        return f"Good events of type '{event_type}'."

    def table_schema(self, table: str) -> T.StructType:
        raw = self.ingest.table_schema(self.spark)
        if table == BAD_TABLE:
            return T.StructType(raw.fields + [T.StructField(REASON_COLUMN, T.StringType(), True)])
        return raw

    def _keep_layout(self) -> None:
        """Shared scans lay their tables out in their own way, so a workspace
        keeps the choice it began with."""
        layout = f"shared_split_scan={self.spec.shared_split_scan} shared_route_scan={self.spec.shared_route_scan}"
        path = self.ws.path("layout")
        if not fsutil.exists(self.spark, path):
            self.spark.createDataFrame([(layout,)], "value string").coalesce(1).write.text(path)
            return
        begun = self.spark.read.text(path).first()[0]
        if begun != layout:
            raise ValueError(f"this workspace was begun with {begun}; it cannot go on with {layout}")

    def ensure_tables(self) -> None:
        """Create the nine tables (with comments) where absent, and widen any
        whose schema is narrower than the contract in force."""
        self._keep_layout()
        self._find_epoch()
        for t in self.spec.all_tables:
            schema, comment = self.table_schema(t), self._comment(t)
            self._ensure_part(self.live_name(t), self._live_part(t), schema, comment)
            if self.epoch.number:
                for i, part in enumerate(self.epoch.kept.get(t, ())):
                    self._ensure_part(self._kept_name(t, i), part, schema, comment)
                members = [self.ws.table(name) for name in self._member_names(t)]
                tables.create_union_view(self.spark, self.ws.table(t), members, schema, comment)

    def _ensure_part(self, name: str, part: Part, schema: T.StructType, comment: str) -> None:
        qualified = self.ws.table(name)
        fsutil_mkdirs(self.spark, part.location)
        if not tables.table_exists(self.spark, qualified):
            tables.create_table(self.spark, self.ws, name, schema, comment, part.options, part.location)
        elif self.spark.table(qualified).schema.simpleString() != schema.simpleString():
            tables.replace_table_schema(self.spark, self.ws, name, schema, comment, part.options, part.location)

    def _kept_name(self, table: str, i: int) -> str:
        return f"{table}__kept_{self.epoch.number}_{i}"

    def _member_names(self, table: str) -> list[str]:
        if not self.epoch.number:
            return [table]
        return [*(self._kept_name(table, i) for i in range(len(self.epoch.kept.get(table, ())))), self.live_name(table)]

    def table(self, name: str) -> DataFrame:
        """A batch read of one of the tables, listing its files afresh."""
        for member in self._member_names(name):
            self.spark.catalog.refreshTable(self.ws.table(member).replace("`", ""))
        return self.spark.read.table(self.ws.table(name))

    def stream(self, table: str) -> DataFrame:
        """One of the tables as a stream of what is new in it.

        A stream that keeps its state in :meth:`checkpoint` sees each row once.
        Bring it up to date before maintenance begins a new epoch.
        """
        return tables.stream_table(self.spark, self.ws.table(self.live_name(table)), self._downstream_batch_files())

    # -- flows -----------------------------------------------------------------

    def _start_bronze(self):
        if self.spec.plain_ingest:
            return start_plain_ingest(
                self.spark,
                self.landing_dir,
                self.spec.contract,
                self.ws.table(BRONZE_TABLE),
                self.ws.checkpoint(BRONZE_TABLE),
                self.glob,
                self.max_files_per_trigger,
            )
        return self.ingest.start(self.spark)

    def _downstream_batch_files(self) -> int:
        """Files per micro-batch for streams reading an upstream table, so a
        large backlog is taken in bounded, separately committed batches."""
        return self.downstream_files_per_trigger or self.max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER

    def _start_split(self, table: str):
        src = self.stream(BRONZE_TABLE)
        if table == GOOD_TABLE:
            out = expectations.observe_expectations(
                validation.good_rows(src, self.spec.rules), table, self.spec.rules_for(table)
            )
        else:
            out = validation.quarantine(src, self.spec.rules)
        return tables.append_stream(out, self.ws.table(self.live_name(table)), self.checkpoint(table))

    def _start_route(self, table: str):
        event_type = next(t for t, name in self.spec.routes if name == table)
        src = self.stream(GOOD_TABLE)
        out = expectations.observe_expectations(
            routing.filter_event_type(src, event_type), table, self.spec.rules_for(table)
        )
        return tables.append_stream(out, self.ws.table(self.live_name(table)), self.checkpoint(table))

    def _start_routes_shared(self):
        """One query over the good table writing every routed table.

        Each micro-batch is read once and kept (memory, then disk) while each
        routed table gets its rows in a ``batch_id=<n>`` folder, replaced on a
        replay, and the expectation counts of all routed tables come from one
        grouped aggregation of the same batch."""
        from pyspark import StorageLevel

        routes = list(self.spec.routes)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            routed = routing.routed(batch, routes)
            routed.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                for _, table in routes:
                    rows = routed.filter(F.col("table_name") == F.lit(table)).drop("table_name")
                    rows.write.mode("overwrite").parquet(f"{self.live_location(table)}/batch_id={batch_id}")
                counted = []
                for table, metrics in expectations.grouped_counts(routed, "table_name", self._route_rules()).items():
                    counted += [(table, batch_id, n, p, f) for n, p, f in metrics]
                if counted:
                    self._write_log(counted)
            finally:
                routed.unpersist()

        src = self.stream(GOOD_TABLE)
        return (
            src.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", self.checkpoint("routed_tables"))
            .trigger(availableNow=True)
            .start()
        )

    def _start_split_shared(self):
        """One query over the raw table writing the good and the bad table.

        Each micro-batch is read once and kept while its valid rows go to the
        good table and its invalid rows, with their reason, to the bad table,
        each into a ``batch_id=<n>`` folder replaced on a replay."""
        from pyspark import StorageLevel

        rules = self.spec.rules
        good_rules = self.spec.rules_for(GOOD_TABLE)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                good = validation.good_rows(batch, rules)
                good.write.mode("overwrite").parquet(f"{self.live_location(GOOD_TABLE)}/batch_id={batch_id}")
                bad = validation.quarantine(batch, rules)
                bad.write.mode("overwrite").parquet(f"{self.live_location(BAD_TABLE)}/batch_id={batch_id}")
                counts = expectations.expectation_counts(good, good_rules).collect()
                self._write_log([(GOOD_TABLE, batch_id, r.rule_name, r.passed, r.failed) for r in counts])
            finally:
                batch.unpersist()

        src = self.stream(BRONZE_TABLE)
        return (
            src.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", self.checkpoint("split_tables"))
            .trigger(availableNow=True)
            .start()
        )

    def _route_rules(self) -> dict[str, Mapping[str, str]]:
        return {table: self.spec.rules_for(table) for _, table in self.spec.routes}

    # Seconds between looks at running queries' progress.  A query keeps only
    # its most recent progress reports, so a long backlog is read as it goes.
    PROGRESS_POLL_SECONDS = 2.0

    def _run_layer(self, starters: list[tuple[str, Callable]]) -> None:
        log.info("refreshing %s", ", ".join(name for name, _ in starters))
        queries = [(name, start()) for name, start in starters]
        seen: set[tuple[str, int]] = set()
        errors = []
        pending = list(queries)
        while pending:
            still = []
            for name, q in pending:
                try:
                    done = q.awaitTermination(self.PROGRESS_POLL_SECONDS / max(1, len(pending)))
                except Exception as exc:
                    log.error("refresh of %s failed: %s", name, exc)
                    errors.append((name, exc))
                    done = True
                counted = self._collect_expectations(name, q, seen)
                if counted:
                    self._write_log(counted)
                if not done:
                    still.append((name, q))
            pending = still
        if errors:
            raise errors[0][1]

    def _collect_expectations(self, table: str, query, seen: set[tuple[str, int]]) -> list[tuple]:
        """(table, batch, rule, passed, failed) rows of micro-batches not yet seen."""
        rules, rows = self.spec.rules_for(table), []
        for batch_id, obs, metrics in tables.observed_metrics(query):
            if obs == table and (table, batch_id) not in seen:
                seen.add((table, batch_id))
                rows += [(table, batch_id, n, p, f) for n, p, f in expectations.metrics_to_rows(metrics, rules)]
        return rows

    def _write_log(self, rows: list[tuple]) -> None:
        """Append expectation counts to the log in one small file."""
        counts = self.spark.createDataFrame(rows, _LOG_SCHEMA).withColumn("epoch", F.lit(self.epoch.number))
        counts.coalesce(1).write.mode("append").parquet(
            self.ws.path("expectation_log")
        )

    def refresh(self, only: Iterable[str] | None = None) -> None:
        """Bring the selected tables (default: all nine) up to date, then stop."""
        selected = list(only) if only is not None else self.spec.all_tables
        unknown = [t for t in selected if t not in self.spec.all_tables]
        if unknown:
            raise ValueError(f"unknown tables: {unknown}")
        self.ensure_tables()
        if BRONZE_TABLE in selected:
            self._run_layer([(BRONZE_TABLE, self._start_bronze)])
        downstream = [t for t in selected if t != BRONZE_TABLE]
        if downstream and not self.spec.plain_ingest and self.ingest.has_pending_batch(self.spark):
            raise RuntimeError(
                "the raw table has an interrupted ingest batch; refresh bronze_raw_events first"
            )
        layer2 = [t for t in (GOOD_TABLE, BAD_TABLE) if t in selected]
        if layer2 and self.spec.shared_split_scan:
            if len(layer2) != 2:
                raise ValueError("with a shared split scan the good and bad tables refresh together")
            self._run_layer([("split_tables", self._start_split_shared)])
        elif layer2:
            self._run_layer([(t, (lambda t=t: self._start_split(t))) for t in layer2])
        layer3 = [t for t in self.spec.routed_tables if t in selected]
        if layer3 and self.spec.shared_split_scan and fsutil.pending_batches(self.spark, self.checkpoint("split_tables")):
            raise RuntimeError("the good table has an interrupted batch; refresh the good and bad tables first")
        if layer3 and self.spec.shared_route_scan:
            if set(layer3) != set(self.spec.routed_tables):
                raise ValueError("with a shared route scan the routed tables refresh together")
            self._run_layer([("routed_tables", self._start_routes_shared)])
        elif layer3:
            self._run_layer([(t, (lambda t=t: self._start_route(t))) for t in layer3])

    # -- reports ---------------------------------------------------------------

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) for the nine tables."""
        frames = [
            self.table(t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in self.spec.all_tables
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def expectation_log(self) -> DataFrame:
        """Per table and micro-batch, pass and fail counts of each expectation.

        A micro-batch is counted once even if its counts were logged twice (a
        process that died between logging and stopping)."""
        path = self.ws.path("expectation_log")
        if not fsutil.exists(self.spark, path):
            return self.spark.createDataFrame([], _LOG_SCHEMA)
        return (
            self.spark.read.schema(_STORED_LOG_SCHEMA)
            .parquet(path)
            .dropDuplicates(["epoch", "table_name", "batch_id", "rule_name"])
            .drop("epoch")
        )


def fsutil_mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = fsutil._fs_and_path(spark, path)
    fs.mkdirs(hpath)

