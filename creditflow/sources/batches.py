"""Tables that a stream adds to batch by batch, each batch exactly once.

Every batch gets its own folder. Once it is written in full, its name is appended to a
log, and readers only see what the log names. A batch that failed midway is written
again under a new name, so nothing has to be deleted.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditflow.sources.presence import if_present

_LOG = "batch bigint, folder string, slices array<int>"


class Batch(NamedTuple):
    number: int
    folder: str
    slices: frozenset[int]


class BatchFolder:
    """The committed batches under ``root``, with rows of ``schema``. One writer is assumed.

    Given ``slice_by``, a column of whole numbers, a batch's files each hold a narrow range of
    it, and the log keeps which of its values a batch holds.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, slice_by: str | None = None):
        self.spark, self.root, self.schema, self.slice_by = spark, root.rstrip("/"), schema, slice_by
        log = if_present(lambda: spark.read.schema(_LOG).parquet(f"{self.root}/_log"))
        rows = [] if log is None else log.collect()  # one row per batch
        self.batches = {row["batch"]: Batch(row["batch"], row["folder"], frozenset(row["slices"])) for row in rows}

    def add(self, number: int, rows: DataFrame, slices: set[int] | None = None) -> None:
        """Write ``rows`` as batch ``number``, unless that is committed already.

        ``slices`` names what the batch covers, where it may hold no row of some of them.
        """
        if number in self.batches:
            return
        folder = f"batch={number}-{uuid.uuid4().hex[:8]}"
        rows = rows.select(*self.schema.fieldNames())
        if self.slice_by:
            rows = rows.repartitionByRange(self.slice_by).sortWithinPartitions(self.slice_by)
        rows.write.parquet(f"{self.root}/{folder}")
        if slices is None and self.slice_by:
            written = self._read([folder]).select(self.slice_by).distinct()
            slices = {row[0] for row in written.collect()}
        self.spark.createDataFrame([(number, folder, sorted(slices or []))], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        self.batches[number] = Batch(number, folder, frozenset(slices or []))

    def slices(self, before: int | None = None) -> set[int]:
        """The slices that any batch covers, or any batch earlier than ``before``."""
        return {part for b in self.batches.values() if before is None or b.number < before for part in b.slices}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", self.root)
                .parquet(*[f"{self.root}/{folder}" for folder in folders]).select(*self.schema.fieldNames()))

    def read(self) -> DataFrame:
        """All committed rows."""
        return self._read([batch.folder for batch in self.batches.values()])

    def read_newest(self) -> DataFrame:
        """Of each slice, the rows of the last batch that covers it."""
        newest = {part: b.folder for b in sorted(self.batches.values()) for part in b.slices}
        if not newest:
            return self._read([])
        # One row per slice, so the calendar bounds what is broadcast.
        valid = self.spark.createDataFrame([(part, folder.partition("=")[2]) for part, folder in newest.items()],
                                           f"{self.slice_by} int, batch string")
        rows = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(
            *[f"{self.root}/{folder}" for folder in set(newest.values())])
        return (rows.withColumn("batch", F.col("batch").cast("string"))
                .join(F.broadcast(valid), [self.slice_by, "batch"]).select(*self.schema.fieldNames()))

    def read_batch(self, number: int) -> DataFrame:
        return self._read([self.batches[number].folder])

    def read_before(self, number: int, slices: set[int]) -> DataFrame:
        """Rows of earlier batches that hold any of ``slices``; only those batches are opened."""
        return self._read([b.folder for b in self.batches.values() if b.number < number and b.slices & slices])
