"""A landing folder whose many small files are rewritten into few large ones while it grows.

The stream that fills the folder lists its files in a log, so they can't be replaced. They
are copied instead. Every compaction commits one list: the large files it leaves, and the
landing files whose rows they hold. A reader takes the large files and, through the
stream's own log, all landing files not on the list. So each committed row is found
exactly once at any moment, whether a compaction runs, fails or has just finished, and
the stream notices nothing.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditflow.sources.versions import VersionedFolder

TARGET_BYTES = 256 * 1024 * 1024


def _files(df: DataFrame) -> set[str]:
    return {unquote(file) for file in df.inputFiles()}


def _name(file: str) -> str:
    """Spark gives every file a unique name, while the form of its path varies."""
    return file.rsplit("/", 1)[-1]


class CompactedFolder:
    """``landing``, filled by a stream, with copies of its rows in larger files under ``root``.

    Any number of readers may be at work, but only one compaction at a time.
    """

    def __init__(self, spark: SparkSession, landing: str, root: str, schema: StructType):
        self.spark, self.landing, self.root, self.schema = spark, landing, root.rstrip("/"), schema
        self._versions = VersionedFolder(spark, self.root)

    def _listed(self) -> tuple[set[str], set[str]]:
        """The current large files, and the landing files that they stand for."""
        self._versions.refresh()
        version = self._versions.current()
        if version is None:
            return set(), set()
        rows = self.spark.read.schema("file string, is_copied boolean").parquet(version).collect()  # one row per file
        return {r["file"] for r in rows if not r["is_copied"]}, {r["file"] for r in rows if r["is_copied"]}

    def _open(self, files: set[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*sorted(files))

    def _landed(self) -> set[str]:
        # Read as a folder, which shows only files that the stream has committed.
        return _files(self.spark.read.schema(self.schema).parquet(self.landing))

    def files(self) -> set[str]:
        """The files that hold every committed row once."""
        large, copied = self._listed()
        return large | (self._landed() - copied)

    def read(self) -> DataFrame:
        """Every committed landed row once, as it was written."""
        return self._open(self.files())

    def compact(self, target_bytes: int = TARGET_BYTES) -> int:
        """Copy landing files that aren't copied yet into files of about ``target_bytes``.

        Earlier copies under half that size are rewritten along with them, so the work is in
        proportion to the new rows and the files still grow. Returns how many files were
        rewritten. What a failed compaction leaves behind is never read.
        """
        large, copied = self._listed()
        new = self._landed() - copied
        if not new:
            return 0
        sizes = self.spark.read.format("binaryFile").load(sorted(large | new)).select("path", "length")
        sizes = {_name(row["path"]): row["length"] for row in sizes.collect()}  # one row per file
        small = {file for file in large if sizes[_name(file)] < target_bytes / 2}
        chosen = small | new
        count = max(1, round(sum(sizes[_name(file)] for file in chosen) / target_bytes))
        version = self._versions.new_version()
        rows = f"{version}-rows"
        self._open(chosen).coalesce(count).write.parquet(rows)
        written = _files(self.spark.read.schema(self.schema).parquet(rows))
        entries = [(file, False) for file in (large - small) | written] + [(file, True) for file in copied | new]
        self.spark.createDataFrame(entries, "file string, is_copied boolean").coalesce(1).write.parquet(version)
        self._versions.commit(version)
        return len(chosen)
