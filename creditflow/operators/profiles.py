"""Topic and landing profiles: resends, fan-out, unanswered and orphan messages.

All are grouped counts or anti-joins on the message key. Counts aggregate
partially before the shuffle, so a hot key costs one row per map task. The
anti-joins compare against distinct keys, which are stored first: adaptive
execution splits a hot key's rows only if both sides of a join are read anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.session import new_run_dir


def resend_profile(requests: DataFrame) -> DataFrame:
    """Per send count: how many keys were sent that often, and their messages."""
    per_key = (requests.where(F.col("key").isNotNull())
               .groupBy("key").agg(F.count(F.lit(1)).alias("sends")))
    return (per_key.groupBy("sends").agg(F.count(F.lit(1)).alias("applications"))
            .withColumn("messages", F.col("sends") * F.col("applications")))


def landing_fanout(landing: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` ids by landed rows, with distinct request times and row share."""
    total = landing.select(F.count(F.lit(1))).scalar()
    per_id = landing.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("created").alias("request_copies"))
    return (per_id.orderBy(F.desc("landed_rows"), F.asc("uuid")).limit(top)
            .select("uuid", "landed_rows", "request_copies",
                    (F.col("landed_rows") / F.col("request_copies")).alias("per_copy"),
                    (F.col("landed_rows") / total).alias("share")))


def _distinct_keys(messages: DataFrame) -> DataFrame:
    spark, folder = messages.sparkSession, new_run_dir(messages.sparkSession, "distinct-keys")
    messages.where(F.col("key").isNotNull()).select("key").distinct().write.parquet(folder)
    return spark.read.schema("key binary").parquet(folder)


def unanswered_messages(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """The ``requests`` with a key that no decision message carries, as they are."""
    return (requests.where(F.col("key").isNotNull())
            .join(_distinct_keys(decisions), "key", "left_anti").select(*requests.columns))


def unanswered_requests(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Where and when each request was sent whose key no decision message carries."""
    return (unanswered_messages(requests, decisions)
            .select("partition", "offset", F.col("key").cast("string").alias("uuid"),
                    F.col("timestamp").alias("created")))


def orphan_decisions(decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Decision messages whose key is null or was never sent as a request."""
    return (decisions.join(_distinct_keys(requests), "key", "left_anti")
            .select("partition", "offset", F.col("key").cast("string").alias("uuid"),
                    F.col("value").cast("string").alias("target"),
                    F.col("timestamp").alias("decided")))


def sent_applications_estimate(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact count of keyed messages and a HyperLogLog++ estimate of distinct keys."""
    keyed = requests.where(F.col("key").isNotNull())
    return keyed.agg(F.count(F.lit(1)).alias("messages"),
                     F.approx_count_distinct("key", rsd).alias("_estimate")) \
        .select("messages", F.least("_estimate", "messages").cast("bigint").alias("distinct_keys"))


# Delay buckets between a request message and a decision for the same id.
DELAY_BUCKETS = (
    ("before_request", None, 0),
    ("under_1s", 0, 1),
    ("1s_to_1m", 1, 60),
    ("1m_to_10m", 60, 600),
    ("10m_to_1h", 600, 3600),
    ("1h_to_1d", 3600, 86400),
    ("over_1d", 86400, None),
)


def decision_delay_profile(pairs: DataFrame) -> DataFrame:
    """Pairs per delay bucket, with the share of all pairs and the running share.

    ``pairs`` hold ``created`` (request time) and ``decided`` (decision time).
    The share is taken over the seven bucket rows, so it needs no second pass
    over the pairs.
    """
    delay = (F.unix_micros("decided") - F.unix_micros("created")) / F.lit(1_000_000.0)
    bucket = None
    order = None
    for i, (name, low, high) in enumerate(DELAY_BUCKETS):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (delay >= low)
        if high is not None:
            cond = cond & (delay < high)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i + 1)) if order is None else order.when(cond, F.lit(i + 1))
    counted = (pairs.groupBy(bucket.alias("bucket"), order.alias("bucket_order"))
               .agg(F.count(F.lit(1)).alias("pairs")))
    whole = Window.partitionBy()
    running = Window.orderBy("bucket_order").rowsBetween(Window.unboundedPreceding, 0)
    return counted.select(
        "bucket", "bucket_order", "pairs",
        (F.col("pairs") / F.sum("pairs").over(whole)).alias("share"),
        (F.sum("pairs").over(running) / F.sum("pairs").over(whole)).alias("cumulative_share"))
