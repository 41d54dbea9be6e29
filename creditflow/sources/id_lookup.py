"""Finding which ids a large table may already hold, without reading all of its ids.

A copy of the table's ids is stored in folders by a hash of the id. A small load reads only
the folders of its own ids, and the id column of the few files that were added since the
copy was made. Once those become many, a new copy is made, so its cost is spread over many loads.

The copy remembers which files it covers. Whatever else was written to the table, by
another job or by one that failed later, is therefore never missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.sources.versions import VersionedFolder

# Folders of ids. A load of k ids reads at most k of them.
BUCKETS = 1024
# A new copy is made when more files than these, and than a quarter of those covered, were added.
NEW_FILES = 128


class IdLookup:
    """The ids in column ``column`` of a growing Parquet folder, with its copies under ``root``."""

    def __init__(self, spark: SparkSession, root: str, column: str,
                 buckets: int = BUCKETS, new_files: int = NEW_FILES):
        self.spark, self.column, self.buckets, self.new_files = spark, column, buckets, new_files
        self.copies = VersionedFolder(spark, root)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.buckets)).cast("int")

    def _ids(self, table: str, files: set[str] | None = None) -> DataFrame:
        paths = [table] if files is None else [f"{table}/{name}" for name in sorted(files)]
        return self.spark.read.schema(f"{self.column} string").parquet(*paths)

    def _covered(self, copy: str | None) -> set[str]:
        if copy is None:
            return set()
        files = self.spark.read.parquet(f"{copy}/files").where(F.col("buckets") == self.buckets)
        return {row["file"] for row in files.collect()}  # one row per file of the table

    def _copy(self, table: str, files: set[str]) -> str:
        copy = self.copies.new_version()
        (self._ids(table, files).withColumn("bucket", self._bucket()).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{copy}/ids"))
        self.spark.createDataFrame([(self.buckets, name) for name in sorted(files)], "buckets int, file string") \
            .coalesce(1).write.parquet(f"{copy}/files")
        return self.copies.commit(copy)

    def near(self, table: str, wanted: DataFrame) -> DataFrame:
        """Ids of the Parquet folder ``table``, among them all that ``wanted`` holds too.

        Ids may repeat. ``table`` can be another folder than before, as after a replacement.
        """
        present = {path.rsplit("/", 1)[-1] for path in self._ids(table).inputFiles()}
        self.copies.refresh()
        copy = self.copies.current()
        covered = self._covered(copy)
        if not covered or not covered <= present:  # made with other buckets, or of a table since replaced
            copy, covered = None, set()
        if len(present - covered) > max(self.new_files, len(covered) // 4):
            copy, covered = self._copy(table, present), present
        if copy is None:
            return self._ids(table)
        buckets = [row[0] for row in wanted.select(self._bucket()).distinct().collect()]  # at most ``self.buckets``
        found = (self.spark.read.schema(f"{self.column} string, bucket int").parquet(f"{copy}/ids")
                 .where(F.col("bucket").isin(buckets)).select(self.column))
        added = present - covered
        return found.union(self._ids(table, added)) if added else found
