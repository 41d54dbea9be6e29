"""What decisions belong to, and how long they stood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.rules import decision_result
from creditflow.operators.joins import valid_requests
from creditflow.operators.nearest import with_nearest

REQUEST_FIELDS = ["region", "job_title", "salary", "loan_amount", "period"]


def pair_with_causes(request_messages: DataFrame, decision_messages: DataFrame) -> DataFrame:
    """Each decision message with the valid request that caused it: the latest one of its key so far.

    An application sent k times and decided m times gives m rows, not k * m. A request at
    the same moment counts; of several at one moment the greatest offset, then the greatest
    partition wins. Decisions without a request so far are left out.
    """
    requests = valid_requests(request_messages).select(
        "key", F.col("created").alias("at"), F.lit(False).alias("is_decision"), "offset", "partition",
        F.lit(None).cast("string").alias("target"), F.struct("created", *REQUEST_FIELDS).alias("request"))
    decisions = decision_messages.where(F.col("key").isNotNull()).select(
        "key", F.col("timestamp").alias("at"), F.lit(True).alias("is_decision"), "offset", "partition",
        F.col("value").cast("string").alias("target"), F.lit(None).cast(requests.schema["request"].dataType).alias("request"))
    paired = with_nearest(requests.union(decisions), "key", "at", "request", "cause",
                          then_by=["is_decision", "offset", "partition"])
    return (paired.where("is_decision and cause is not null")
            .select("partition", "offset", F.col("key").cast("string").alias("uuid"), "cause.created",
                    F.col("at").alias("decided"), *[f"cause.{name}" for name in REQUEST_FIELDS], "target"))


def decision_periods(decision_messages: DataFrame) -> DataFrame:
    """From when to when each application stood approved or declined.

    Different decisions at one moment count as a decline. Neighbouring moments with equal
    results form one period; the last one has no end.
    """
    moments = (decision_messages.where(F.col("key").isNotNull())
               .groupBy("key", F.col("timestamp").alias("valid_from"))
               .agg(F.min(decision_result(F.col("value").cast("string"))).alias("res")))  # NEG sorts before POS
    changes = with_nearest(moments, "key", "valid_from", "res", "before").where("before is null or before <> res")
    changes = changes.withColumn("moment", F.col("valid_from"))
    return (with_nearest(changes, "key", "valid_from", "moment", "valid_to", later=True)
            .select(F.col("key").cast("string").alias("uuid"), "valid_from", "valid_to", "res"))
