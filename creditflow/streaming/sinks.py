"""Shared streaming helpers: starting queries and the Parquet sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_query(writer: DataStreamWriter, spark: SparkSession,
                state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with ``state_partitions`` shuffle and state partitions.

    A stream fixes its partition count at its first start and keeps it in the
    checkpoint; by default it gets one partition per core of the cluster. The
    session setting is changed only while the query starts (the query runs on
    its own copy of the session) and is restored afterwards.
    """
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)


def parquet_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append ``df`` to a Parquet folder, committing each batch in the folder's log."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_query(writer, df.sparkSession, state_partitions)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.id} failed: {error}")
