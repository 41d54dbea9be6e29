"""Tables and models kept as versioned folders, replaced without deleting anything.

A versioned location ``root`` holds one folder per version and an append-only
Parquet table ``root/_versions`` naming them. Replacing the contents writes a
complete new version folder first and then appends its name; readers always
take the newest committed name. A replacement that fails half-way leaves the
previous version current, and no file is ever removed: old versions stay
until an operator clears them. One writer per location is assumed.

A version can be committed with the loads that it includes. They are stored as a table
inside its folder, as a long-lived warehouse can have as many loads as rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditflow.sources.presence import if_present

_LOG = "version string, committed_at timestamp"
# Readers of a version skip this folder, as its name begins with an underscore.
_LOADS = "_loads"


class VersionedFolder:
    """The versions of one table or model under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/_versions"
        self._latest: Row | None = None

    def refresh(self) -> None:
        """Look the current version up again at its next use: another job may have replaced it."""
        self._latest = None

    def _newest(self) -> Row | None:
        if self._latest is None:
            log = if_present(lambda: self.spark.read.schema(_LOG).parquet(self._log))
            if log is not None:
                self._latest = log.orderBy(F.desc("version")).first()
        return self._latest

    def current(self) -> str | None:
        """The folder of the newest committed version, or None before the first."""
        newest = self._newest()
        return f"{self.root}/{newest['version']}" if newest else None

    def loads(self) -> DataFrame | None:
        """The load times (``load_dt``) that the current version includes, if it was committed with them."""
        current = self.current()
        return current and if_present(
            lambda: self.spark.read.schema("load_dt timestamp").parquet(f"{current}/{_LOADS}"))

    def new_version(self) -> str:
        """A fresh, unused folder for the next version (not yet current)."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def commit(self, folder: str, loads: DataFrame | None = None) -> str:
        """Make the fully written ``folder`` the current version."""
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        if loads is not None:
            loads.write.parquet(f"{self.root}/{name}/{_LOADS}")
        entry = self.spark.createDataFrame([(name, dt.datetime.now(dt.timezone.utc))], _LOG)
        entry.coalesce(1).write.mode("append").parquet(self._log)
        self._latest = entry.first()
        return f"{self.root}/{name}"
