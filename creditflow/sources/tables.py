"""Named Parquet tables in a data folder, read as batches or as streams.

A data folder holds one ``<name>.parquet`` per table (a file or a folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditflow.sources.presence import is_folder


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Batch read of table ``name``; with ``schema`` the columns bind by name."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of table ``name``, every file once.

    A table folder is opened itself, which respects the commit log of a stream that
    writes it; a single file is picked out of the data folder.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(base_dir.rstrip("/"))
