"""Where a pipeline keeps its tables and checkpoints.

A workspace is one folder under the shared checkpoint folder the cluster
names in ``spark.checkpoint.dir`` plus one database in the session catalog whose tables live in
that folder.  Nothing is ever deleted: each new workspace has its own folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and tables."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if re.match(r"local(\[|$)", spark.sparkContext.master):
        # All of Spark is one process here, so any folder of it is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventsieve-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


@dataclass(frozen=True)
class Workspace:
    root: str
    database: str

    @classmethod
    def create(cls, spark: SparkSession, label: str, root: str | None = None) -> "Workspace":
        """A fresh workspace named after ``label``."""
        tag = re.sub(r"[^a-z0-9_]", "_", label.lower())
        run = uuid.uuid4().hex[:12]
        base = root.rstrip("/") if root else shared_root(spark) + "/eventsieve"
        ws = cls(f"{base}/{tag}-{run}", f"es_{tag}_{run}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ws.database}` LOCATION '{ws.path('db')}'")
        return ws

    @classmethod
    def attach(cls, spark: SparkSession, root: str, database: str) -> "Workspace":
        """An existing workspace, e.g. after a restart in a new session."""
        ws = cls(root.rstrip("/"), database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ws.database}` LOCATION '{ws.path('db')}'")
        return ws

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table_location(self, name: str) -> str:
        return self.path("tables", name)

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)
