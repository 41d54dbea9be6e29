"""Telling a folder that doesn't exist yet from one that can't be read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """``read()``, or None if its path doesn't exist; any other failure is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system that Spark reads."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()
