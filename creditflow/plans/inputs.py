"""The pipeline's input tables in a data folder, read with their declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from creditflow import schemas
from creditflow.operators.warehouse import Warehouse
from creditflow.session import apply_job_settings, new_run_dir
from creditflow.sources.landing import read_landing_table, register_landing_table
from creditflow.sources.presence import if_present, is_folder
from creditflow.sources.tables import read_table, stream_table, table_path


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    # Calendar parts and days are defined in UTC, whatever the caller's session says.
    apply_job_settings(spark)
    return read_table(spark, data_dir, name, schema)


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_job_settings(spark)
    return stream_table(spark, data_dir, name, schemas.ENVELOPE)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "loan_history", schemas.HISTORY)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "loan_requests", schemas.REQUEST)


def request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "request_messages", schemas.ENVELOPE)


def decision_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "decision_messages", schemas.ENVELOPE)


def request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, "request_messages")


def decision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, "decision_messages")


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "application_fact", schemas.FACT)


def landing_table_name(data_dir: str) -> str:
    return "landing_" + hashlib.md5(data_dir.encode()).hexdigest()[:10]


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed rows through the external landing table, refreshed, numbers as doubles."""
    apply_job_settings(spark)
    table = table_path(data_dir, "landing_rows")
    as_folder = is_folder(spark, table)
    name = register_landing_table(spark, landing_table_name(data_dir), table if as_folder else data_dir,
                                  file_glob=None if as_folder else "landing_rows.parquet", stored_as_float=True)
    return read_landing_table(spark, name)


def landing_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed rows with the types they were stored with (32-bit float numbers)."""
    return _read(spark, data_dir, "landing_rows", schemas.LANDING_STORED)


def working_warehouse(spark: SparkSession, data_dir: str, job: str, with_fact: bool = True,
                      warehouse: str | None = None) -> Warehouse:
    """The lasting warehouse at ``warehouse``, or else a new one in a run folder.

    A warehouse without a fact starts with the one in ``data_dir``, if there is one; an
    existing fact is left in place. Without ``with_fact`` a new fact starts empty.
    """
    apply_job_settings(spark)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, job) + "/warehouse")
    if with_fact and wh.fact_path is None:
        given = if_present(lambda: fact(spark, data_dir))
        if given is not None:
            wh.load_fact(given)
    return wh.create()


def mart_warehouse(spark: SparkSession, data_dir: str, job: str, warehouse: str | None = None) -> Warehouse:
    """The lasting warehouse at ``warehouse``, or else one whose marts live in a new run
    folder and whose fact is the given table, read as it is."""
    if warehouse:
        return working_warehouse(spark, data_dir, job, warehouse=warehouse)
    apply_job_settings(spark)
    return Warehouse(spark, new_run_dir(spark, job) + "/warehouse",
                     fact_path=table_path(data_dir, "application_fact"))
