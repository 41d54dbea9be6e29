"""Removing at-least-once redeliveries from a message stream.

Two messages are copies when key, value and timestamp are all equal (nulls
equal). For every copy key the stream emits exactly one message: the copy
with the smallest (partition, offset) among those in the micro-batch where
the key first appears. A copy arriving any number of batches later is
dropped.

Spark's ``dropDuplicates`` keeps whichever copy a task happens to read first,
which is not the smallest offset when a batch holds copies out of order. So
this is a native streaming aggregate per copy key, in update mode, keeping
``min(struct(partition, offset, topic))`` and the first and latest batch time
the key was seen (``current_timestamp()`` is fixed per micro-batch and kept
in the offset log, so a replayed batch sees the same value). The sink writes
only keys whose first and latest batch are the current one. State is one
small row per distinct message in the checkpointed state store; every step
runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditflow.schemas import ENVELOPE
from creditflow.sources.presence import if_present
from creditflow.streaming.sinks import start_query

COPY_KEY = ["key", "value", "timestamp"]


def copy_groups(messages: DataFrame) -> DataFrame:
    """Per copy key: its earliest copy and the first and latest batch it was seen in."""
    stamped = messages.withColumn("batch_time", F.current_timestamp())
    return stamped.groupBy(*COPY_KEY).agg(
        F.min(F.struct("partition", "offset", "topic")).alias("earliest"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("latest_batch"))


def first_seen(groups: DataFrame) -> DataFrame:
    """The envelope rows of copy keys first seen in the batch ``groups`` came from."""
    return (groups.where(F.col("first_batch") == F.col("latest_batch"))
            .select("key", "value", "earliest.topic", "earliest.partition",
                    "earliest.offset", "timestamp"))


def start_dedupe(messages: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Append the de-duplicated stream to ``out_dir``, one folder per micro-batch.

    A batch replayed after its folder was committed (it holds the writer's
    ``_SUCCESS`` marker) is not written again, so the output never holds a
    message twice; nothing is overwritten or deleted. The first start fixes the number
    of ``state_partitions``, by default one per core.
    """
    spark = messages.sparkSession

    def committed(folder: str) -> bool:
        return if_present(lambda: spark.read.text(f"{folder}/_SUCCESS")) is not None

    def write_batch(batch: DataFrame, epoch: int) -> None:
        folder = f"{out_dir}/batch={epoch}"
        if not committed(folder):
            first_seen(batch).write.mode("append").parquet(folder)

    writer = (copy_groups(messages).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_query(writer, spark, state_partitions)


def read_deduped(spark, out_dir: str) -> DataFrame:
    """Everything :func:`start_dedupe` has written to ``out_dir``."""
    return spark.read.parquet(out_dir).select(*ENVELOPE.fieldNames())
