"""Joins on a hot key are split over several tasks."""

import pytest
from pyspark.sql import functions as F

from creditflow.operators.profiles import orphan_decisions, unanswered_requests

LOW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def low_thresholds(spark):
    before = {key: spark.conf.get(key, None) for key in LOW_THRESHOLDS}
    for key, value in LOW_THRESHOLDS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("find", [unanswered_requests, orphan_decisions])
def test_a_hot_key_is_split(spark, low_thresholds, find):
    # Made-up topic: one key holds nine tenths of the messages.
    key = F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).cast("binary")
    messages = spark.range(0, 40_000, 1, 8).select(
        key.alias("key"), F.sha2(F.col("id").cast("string"), 256).cast("binary").alias("value"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"))
    found = find(messages, messages.where("offset % 20 = 0"))
    assert len(found.collect()) == 38_000
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
