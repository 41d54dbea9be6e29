"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.session import apply_job_settings, new_run_dir

# Rows per Arrow batch handed to Python: documents can be long, so a batch of the
# default size could fill a worker's memory.
ARROW_ROWS = "500"
# Columns that tell where a document lies.
PLACE = ["file", "row"]

T = TypeVar("T")
_held: dict[str, Any] = {}


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work area and read back.

    Later steps then start from files that every executor can reach, so a lost
    executor never causes the work before this point to run again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare(df: DataFrame) -> None:
    """Apply the session settings that the corpus operators rely on."""
    spark = df.sparkSession
    apply_job_settings(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)


def held(key: str, make: Callable[[], T]) -> T:
    """The worker process's own ``make()`` for ``key``, built once.

    Only the latest is kept: workers outlive an operator, and what several operators
    remember would otherwise add up in each of them.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def in_files(docs: DataFrame) -> DataFrame:
    """``docs`` as rows of files, each with its own place; others are written to the shared work area first.

    Only columns and filters on one table leave each row its place. After a join or an
    explode, several rows can come from the same one.
    """
    plan = docs._jdf.queryExecution().analyzed().toString()
    steps = set(re.findall(r"^[ :+-]*(\w+)", plan, re.MULTILINE))
    if not steps <= {"Project", "Filter", "SubqueryAlias", "View", "Relation"}:
        return staged(docs, "documents")
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return staged(docs, "documents")
    return docs


def with_place(docs: DataFrame) -> DataFrame:
    """``docs`` as struct ``doc`` with the file and row that hold each document.

    To match the places of two calls, pass what ``in_files`` returned to both.
    """
    docs = in_files(docs)
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                       F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("row"))
