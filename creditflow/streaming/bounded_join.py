"""Pairing requests with decisions that follow within a time bound, however late they arrive.

A join on event time must forget old messages to stay small, and then loses the pairs of
a message that arrives later still. Here nothing is remembered between batches. Each
batch's messages are stored by day, and a batch reads back only the days that its own
messages can match. In the normal case these are the latest ones, so the cost of a batch
depends on its size and not on the history. A message that is years late reads the few
days around its own time.

Every pair is found once: in the batch of whichever of its two messages comes later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, StructType

from creditflow import schemas
from creditflow.operators.joins import join_within
from creditflow.operators.messages import quarantine_requests
from creditflow.sources.batches import BatchFolder
from creditflow.streaming.sinks import parquet_sink, start_query

STORED = StructType([*schemas.ENVELOPE.fields]).add("is_request", BooleanType()).add("day", IntegerType())


def _stored(messages: DataFrame, is_request: bool) -> DataFrame:
    return messages.where(F.col("key").isNotNull()).select(
        *schemas.ENVELOPE.fieldNames(), F.lit(is_request).alias("is_request"), F.unix_date(F.to_date("timestamp")).alias("day"))


def new_pairs(store: BatchFolder, number: int, max_delay: dt.timedelta) -> DataFrame:
    """Pairs that batch ``number`` of ``store`` completes, with itself and with earlier batches."""
    batch = store.read_batch(number)
    reach = -(-max_delay // dt.timedelta(days=1))
    days = batch.select("is_request", "day").distinct().collect()  # bounded by the calendar
    for_decisions = {row["day"] - ahead for row in days if not row["is_request"] for ahead in range(reach + 1)}
    for_requests = {row["day"] + ahead for row in days if row["is_request"] for ahead in range(reach + 1)}

    def earlier(is_request: bool, wanted: set[int]) -> DataFrame:
        return store.read_before(number, wanted).where((F.col("is_request") == is_request) & F.col("day").isin(*wanted))

    requests, decisions = batch.where("is_request"), batch.where("not is_request")
    return (join_within(requests, decisions.union(earlier(False, for_requests)), max_delay)
            .union(join_within(earlier(True, for_decisions), decisions, max_delay)))


def start_bounded_join(requests: DataFrame, decisions: DataFrame, root: str, checkpoint_root: str,
                       max_delay: dt.timedelta, available_now: bool = True) -> list[StreamingQuery]:
    """Land every valid request with each decision at most ``max_delay`` later, under ``root``.

    ``requests`` and ``decisions`` are message streams. Read the result with :func:`landed_pairs`;
    undecodable requests go to ``root/quarantine``. A restart on the same folders goes on
    where the last committed batch ended, and a batch that is replayed lands nothing twice.
    """
    spark = requests.sparkSession
    store = BatchFolder(spark, f"{root}/messages", STORED, "day")
    landing = BatchFolder(spark, f"{root}/landing", schemas.LANDING)

    def join_batch(batch: DataFrame, number: int) -> None:
        store.add(number, batch)
        landing.add(number, new_pairs(store, number, max_delay))

    writer = (_stored(requests, True).union(_stored(decisions, False)).writeStream
              .option("checkpointLocation", f"{checkpoint_root}/join").foreachBatch(join_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return [start_query(writer, spark),
            parquet_sink(quarantine_requests(requests), f"{root}/quarantine", f"{checkpoint_root}/quarantine", available_now)]


def landed_pairs(spark, root: str) -> DataFrame:
    """Everything that :func:`start_bounded_join` has landed under ``root``."""
    return BatchFolder(spark, f"{root}/landing", schemas.LANDING).read()
