"""Joining request messages with their decisions.

The same function serves a one-shot batch over retained topics and a
stream-stream join; Spark picks the physical join for each.

Key skew: one application may be sent far more often than any other (a third
of all messages is assumed possible), and an id sent k times with m decisions
yields k * m rows. The join therefore deals a key's messages over a grid. A hash of
its (partition, offset) gives each request a row and each decision a column. Requests
are repeated for every column and decisions for every row, so each pair meets in exactly
one cell, and no task gets all requests or all decisions of a hot application. With n
cells a message is repeated about sqrt(n) times only.

Given the hot keys (see :func:`hot_keys`, a profile of both topics), only those
are dealt over ``hot_buckets`` cells (by default one per core of the cluster), and
every other key joins in one cell with nothing repeated. Without a hot-key list every
key gets ``salt_buckets`` cells, which needs no profile but repeats every message.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.operators.messages import valid_request_fields
from creditflow.sources.presence import if_present

DEFAULT_SALT_BUCKETS = 8
# Keys holding at least this share of a topic's messages count as hot.
HOT_KEY_MIN_SHARE = 0.001


def hot_keys(*topics: DataFrame, min_share: float = HOT_KEY_MIN_SHARE) -> list[bytes] | None:
    """The keys that hold at least ``min_share`` of the messages of any of ``topics``.

    Counts are taken on each side of the shuffle, and a topic can't have more than
    1 / ``min_share`` such keys, so few reach the driver whatever the data size. If the
    topics are empty, nothing is known about their keys: None, so that all are dealt alike.
    """
    found, empty = set(), True
    for topic in topics:
        keyed = topic.where(F.col("key").isNotNull())
        total = keyed.count()
        empty = empty and total == 0
        counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        found |= {bytes(row["key"]) for row in counts.where(F.col("n") >= min_share * total).collect()}
    return None if empty else sorted(found)


def valid_requests(messages: DataFrame) -> DataFrame:
    """Decodable request messages with a key, as join input."""
    return (valid_request_fields(messages.where(F.col("key").isNotNull()))
            .select("key", "partition", "offset", F.col("timestamp").alias("created"),
                    "region", "job_title", "salary", "loan_amount", "period"))


def join_decisions(request_messages: DataFrame, decision_messages: DataFrame,
                   salt_buckets: int = DEFAULT_SALT_BUCKETS,
                   max_delay: str | None = None, keep_decided: bool = False,
                   hot: list[bytes] | None = None, hot_buckets: int | None = None) -> DataFrame:
    """Every (valid request message, decision message) pair with equal keys.

    Keys compare as exact bytes and a null key never matches. An id sent k
    times with m decisions gives k * m rows. Output columns are the landing
    schema: ``uuid, created, region, job_title, salary, loan_amount, period,
    target``.

    With ``max_delay`` (e.g. ``"10 minutes"``) only decisions timed within
    ``[request time, request time + max_delay]`` match. ``keep_decided`` adds the decision
    message's time as ``decided``. ``hot`` lists keys to deal over
    ``hot_buckets`` cells; other keys then stay in one.
    """
    requests = valid_requests(request_messages)
    decisions = (decision_messages.where(F.col("key").isNotNull())
                 .select(F.col("key").alias("d_key"), "partition", "offset",
                         F.col("value").cast("string").alias("target"),
                         F.col("timestamp").alias("decided")))

    def cells(key: str, count: int) -> Column:
        if hot is None:
            return F.lit(count)
        return F.when(F.col(key).isin(*hot), F.lit(count)).otherwise(F.lit(1)) if hot else F.lit(1)

    def dealt(messages: DataFrame, key: str, own: str, own_cells: int, other: str, other_cells: int) -> DataFrame:
        place = F.pmod(F.xxhash64("partition", "offset"), cells(key, own_cells).cast("long")).cast("int")
        return (messages.withColumn(own, place).drop("partition", "offset")
                .withColumn(other, F.explode(F.sequence(F.lit(0), cells(key, other_cells) - F.lit(1)))))

    spread = salt_buckets if hot is None else hot_buckets or request_messages.sparkSession.sparkContext.defaultParallelism
    columns = isqrt(spread)
    rows = -(-spread // columns)
    requests = dealt(requests, "key", "r_row", rows, "r_column", columns)
    decisions = dealt(decisions, "d_key", "d_column", columns, "d_row", rows)
    condition = ((F.col("key") == F.col("d_key")) & (F.col("r_row") == F.col("d_row"))
                 & (F.col("r_column") == F.col("d_column")))
    if max_delay is not None:
        condition = condition & (F.col("decided") >= F.col("created")) & (
            F.col("decided") <= F.col("created") + F.expr(f"INTERVAL {max_delay}"))
    joined = requests.join(decisions, condition, "inner")
    return joined.select(F.col("key").cast("string").alias("uuid"), "created", "region",
                         "job_title", "salary", "loan_amount", "period", "target",
                         *(["decided"] if keep_decided else []))


def join_within(request_messages: DataFrame, decision_messages: DataFrame, max_delay: dt.timedelta) -> DataFrame:
    """Valid requests with each decision of the same key at most ``max_delay`` later, in the landing schema.

    Time is cut into spans of that length. A request can only match decisions of its own
    span and the next, so both sides are joined by key and span. A hot key's messages then
    spread over as many tasks as they have spans, and are compared only with near ones.
    """
    length = max_delay // dt.timedelta(microseconds=1)
    requests = valid_requests(request_messages).withColumn("span", F.expr(f"unix_micros(created) div {length}"))
    requests = requests.withColumn("span", F.explode(F.array(F.col("span"), F.col("span") + 1)))
    decisions = decision_messages.select("key", F.col("value").cast("string").alias("target"), F.col("timestamp").alias("decided"),
                                         F.expr(f"unix_micros(timestamp) div {length}").alias("span"))
    delay = F.unix_micros("decided") - F.unix_micros("created")
    return (requests.join(decisions, ["key", "span"]).where(delay.between(0, length))
            .select(F.col("key").cast("string").alias("uuid"), "created", "region", "job_title",
                    "salary", "loan_amount", "period", "target"))


def salting_plan(spark, folder: str, hot: Callable[[], list[bytes] | None] | list[bytes] | None,
                 hot_buckets: int | None = None) -> tuple[list[bytes] | None, int | None]:
    """The hot keys and salt count a stream keeps for the life of its checkpoint.

    The first start stores ``hot`` and ``hot_buckets`` in ``folder``; later
    starts read them back and ignore new values, because join state already
    holds requests salted the old way and a decision must meet them under the
    same salts. ``hot`` may be a function, which then runs at the first start only.
    With ``hot`` None every key is salted uniformly, for good.
    """
    stored = if_present(lambda: spark.read.schema("key binary, buckets int").parquet(folder))
    rows = stored.collect() if stored is not None else []
    if not rows:  # first start
        hot = hot() if callable(hot) else hot
        buckets = None if hot is None else hot_buckets or spark.sparkContext.defaultParallelism
        spark.createDataFrame([(k, buckets) for k in hot or []] or [(None, buckets)],
                              "key binary, buckets int").coalesce(1).write.mode("append").parquet(folder)
        return hot, buckets
    if rows[0]["buckets"] is None:
        return None, None
    return [bytes(r["key"]) for r in rows if r["key"] is not None], rows[0]["buckets"]
