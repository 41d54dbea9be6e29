"""Reports that stay current while messages arrive, however late these are.

A streaming aggregate must forget old hours to stay small, and then ignores what arrives
for them later. Here each batch's messages are stored by hour. A batch works out anew only
the hours that its messages can change, and its rows take the place of what earlier batches
said about those hours. So the report always equals the same rule applied to all messages
at once, and a batch costs as much as the hours it touches, whatever the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, StructType

from creditflow.functions.rules import decision_result
from creditflow.operators.nearest import with_nearest
from creditflow.schemas import RESULT_APPROVED
from creditflow.sources.batches import BatchFolder
from creditflow.streaming.sinks import start_query

HOUR = dt.timedelta(hours=1)
MESSAGES = StructType().add("key", "binary").add("value", "binary").add("timestamp", "timestamp") \
    .add("is_request", BooleanType()).add("hour", IntegerType())
RATES = StructType().add("hour", IntegerType()).add("approved", "long").add("total", "long")
ALERTS = StructType().add("hour", IntegerType()).add("uuid", "string").add("created", "timestamp").add("due", "timestamp")


def hour_number(time: str) -> Column:
    """Hours since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / 3600).cast("int")


def _stored(messages: DataFrame, is_request: bool) -> DataFrame:
    return messages.where("timestamp is not null").select(
        "key", "value", "timestamp", F.lit(is_request).alias("is_request"), hour_number("timestamp").alias("hour"))


def _start(messages: DataFrame, root: str, checkpoint: str, schema: StructType, available_now: bool,
           renew: Callable[[BatchFolder, int], tuple[DataFrame, set[int]]]) -> StreamingQuery:
    """Store each batch, then let ``renew`` say which hours it changes and what now holds for them."""
    spark = messages.sparkSession
    store = BatchFolder(spark, f"{root}/messages", MESSAGES, "hour")
    report = BatchFolder(spark, f"{root}/report", schema, "hour")

    def update(batch: DataFrame, number: int) -> None:
        store.add(number, batch)
        if number not in report.batches and store.batches[number].slices:
            report.add(number, *renew(store, number))

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_query(writer, spark)


def _messages(store: BatchFolder, number: int, hours: set[int]) -> DataFrame:
    """The distinct messages of ``hours`` up to batch ``number``; redelivered copies count once."""
    return store.read_before(number + 1, hours).where(F.col("hour").isin(*hours)).distinct()


def start_approval_rate(decisions: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the approvals per hour of a decision stream under ``root``; read them with :func:`approval_rate`.

    A restart on the same folders goes on after the last committed batch, and a replayed batch counts once.
    """
    def count(store: BatchFolder, number: int) -> tuple[DataFrame, set[int]]:
        hours = set(store.batches[number].slices)
        approved = decision_result(F.col("value").cast("string")) == RESULT_APPROVED
        return (_messages(store, number, hours).groupBy("hour")
                .agg(F.count_if(approved).alias("approved"), F.count("*").alias("total"))), hours

    return _start(_stored(decisions, False), root, checkpoint, RATES, available_now, count)


def approval_rate(spark: SparkSession, root: str) -> DataFrame:
    """Decisions, approvals and their share for each hour with a decision so far."""
    return BatchFolder(spark, f"{root}/report", RATES, "hour").read_newest().select(
        F.timestamp_seconds(F.col("hour").cast("long") * 3600).alias("hour"), "approved", "total",
        (F.col("approved") / F.col("total")).alias("approval_rate"))


def overdue_requests(messages: DataFrame, max_wait: dt.timedelta, now: dt.datetime) -> DataFrame:
    """Requests among ``messages`` whose key got no decision within ``max_wait``, if that ended before ``now``.

    One row per key and moment. Only the next decision after each request matters, so the
    work stays in proportion to the messages of a key, not to its pairs.
    """
    messages = messages.where("key is not null").select(
        "key", "timestamp", "hour", F.expr("not is_request").alias("is_decision")).distinct()
    messages = messages.withColumn("decided", F.when(F.col("is_decision"), F.col("timestamp")))
    due = F.col("timestamp") + F.lit(max_wait)
    return (with_nearest(messages, "key", "timestamp", "decided", "answered", then_by=["is_decision"], later=True)
            .where(~F.col("is_decision") & (due < F.lit(now)) & (F.col("answered").isNull() | (F.col("answered") > due)))
            .select("hour", F.col("key").cast("string").alias("uuid"), F.col("timestamp").alias("created"), due.alias("due")))


def start_overdue_alerts(requests: DataFrame, decisions: DataFrame, root: str, checkpoint: str,
                         max_wait: dt.timedelta, available_now: bool = True) -> StreamingQuery:
    """Raise an alert under ``root`` for each request without a decision within ``max_wait``.

    Read them with :func:`overdue_alerts`. Time is what the newest message of both streams
    says. An alert goes away if its decision turns up late. Restarts are as in
    :func:`start_approval_rate`.
    """
    reach = -(-max_wait // HOUR)

    def judge(store: BatchFolder, number: int) -> tuple[DataFrame, set[int]]:
        arrived, known, before = store.batches[number].slices, store.slices(number + 1), store.slices(number)
        # A message can change its own hour and those whose requests wait for it. As time moves
        # on, the waits that had not ended at the batch before are looked at again.
        changed = {hour - back for hour in arrived for back in range(reach + 1)}
        waiting = {hour for hour in known if before and hour >= max(before) - reach}
        hours = (changed | waiting) & known
        now = _messages(store, number, {max(known)}).agg(F.max("timestamp")).first()[0]
        needed = {hour + ahead for hour in hours for ahead in range(reach + 1)} & known
        found = overdue_requests(_messages(store, number, needed), max_wait, now)
        return found.where(F.col("hour").isin(*hours)), hours

    return _start(_stored(requests, True).union(_stored(decisions, False)), root, checkpoint, ALERTS, available_now, judge)


def overdue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand: ``uuid``, when the request was ``created`` and when its decision was ``due``."""
    return BatchFolder(spark, f"{root}/report", ALERTS, "hour").read_newest().select("uuid", "created", "due")
