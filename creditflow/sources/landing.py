"""The landing folder as an external table.

The stream join appends Parquet files and records each committed batch in
the sink's ``_spark_metadata`` log. A table declared over the folder (not a
glob) reads through that log, so files of an uncommitted batch never appear;
a catalog table caches its file list, so every read refreshes it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.operators.shapes import conform_types
from creditflow.schemas import LANDING, LANDING_STORED, ddl


def register_landing_table(spark: SparkSession, name: str, folder: str,
                           file_glob: str | None = None, stored_as_float: bool = False) -> str:
    """Declare ``name`` over ``folder`` without copying data.

    ``file_glob`` limits the table to matching file names in the folder.
    ``stored_as_float`` declares the numbers as 32-bit floats, as earlier
    runs stored them; reads widen them to double either way.
    """
    schema = LANDING_STORED if stored_as_float else LANDING
    options = f"OPTIONS (pathGlobFilter '{file_glob}') " if file_glob else ""
    declare_external_table(spark, name, f"({ddl(schema)}) USING parquet {options}"
                                        f"LOCATION '{folder.rstrip('/')}'")
    return name


def declare_external_table(spark: SparkSession, name: str, definition: str) -> None:
    """``CREATE TABLE name definition``, replacing an earlier external declaration.

    Dropping an external table removes only its catalog entry. A managed
    table of that name (whose drop would delete data) is left alone and is
    an error.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; not replacing it")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} {definition}")


def read_landing_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh, then read every committed landed row with numbers as doubles."""
    spark.sql(f"REFRESH TABLE {name}")
    return conform_types(spark.table(name), LANDING)
