"""Stand-in applications drawn from the value domains of the history.

Every row is built in parallel from ``spark.range(n)``: a seeded hash gives
each row a version-4 UUID and, per column, a uniform index into that
column's domain (its distinct non-null values, densely numbered without a
single-task window). The domain lookup is a join on the index, broadcast only
for a domain whose counted size is under ``broadcast_limit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.randomness import uniform, uuid4
from creditflow.functions.rules import AFFORDABILITY_THRESHOLD
from creditflow.operators.indexing import with_row_index
from creditflow.schemas import REQUEST

DOMAIN_COLUMNS = ("region", "job_title", "salary", "loan_amount", "period")
DEFAULT_BROADCAST_LIMIT = 1_000_000


def domain(history: DataFrame, column: str) -> DataFrame:
    """``(idx, value)``: the distinct non-null values of ``column``, numbered 0 .. d-1.

    Values are numbered in sorted order, so the numbering is the same on every run.
    """
    values = history.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column)
    return with_row_index(values, "idx").select("idx", F.col(column))


def rule_target(salary: str = "salary", loan_amount: str = "loan_amount",
                period: str = "period", threshold: float = AFFORDABILITY_THRESHOLD):
    """1 exactly when amount / period / salary < threshold with salary and period above 0."""
    s, a, p = (F.col(c).cast("double") for c in (salary, loan_amount, period))
    ok = (s > 0) & (p > 0) & (F.try_divide(F.try_divide(a, p), s) < F.lit(threshold))
    return F.when(F.coalesce(ok, F.lit(False)), 1).otherwise(0).cast("int")


def synthesize(spark: SparkSession, history: DataFrame, n: int = 1_000_000, seed: int = 0,
               labelled: bool = True,
               broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``n`` applications with attributes drawn uniformly and independently."""
    rows = spark.range(n).withColumnRenamed("id", "row")
    rows = rows.withColumn("uuid", uuid4("synth-id", seed, F.col("row")))
    for column in DOMAIN_COLUMNS:
        values = domain(history, column)
        values.cache()
        size = values.count()
        if size == 0:
            raise ValueError(f"history has no non-null {column} to draw from")
        pick = F.floor(uniform(f"synth-{column}", seed, F.col("row")) * F.lit(size)).cast("long")
        rows = rows.withColumn(f"_{column}_idx", pick)
        lookup = values.withColumnRenamed("idx", f"_{column}_idx")
        if size <= broadcast_limit:
            lookup = F.broadcast(lookup)
        rows = rows.join(lookup, f"_{column}_idx").drop(f"_{column}_idx")
    out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REQUEST.fields])
    if labelled:
        out = out.withColumn("target", rule_target())
    return out
