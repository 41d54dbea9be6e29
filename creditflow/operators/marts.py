"""The reporting marts and the reports read from them.

Each mart is a grouped count with a two-stage (partial, then final) hash
aggregate, so a hot group costs one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.schemas import RESULT_APPROVED


def calendar_parts(ts: str = "created") -> list[F.Column]:
    """Calendar year and month (1 to 12) of ``ts`` in the session time zone (UTC)."""
    return [F.year(ts).cast("bigint").alias("c_year"), F.month(ts).cast("bigint").alias("c_month")]


def monthly_counts(fact: DataFrame) -> DataFrame:
    """Fact rows counted by calendar year and month (UTC) of ``created`` and ``res``."""
    return (fact.groupBy(*calendar_parts("created"), F.col("res"))
            .agg(F.count(F.lit(1)).alias("cnt")))


# White space collapsed inside and trimmed around region and job title spellings.
_SPACES = r"[ \t\n\x0B\f\r]+"


def tidy_spelling(c: str) -> F.Column:
    """``c`` with white space runs collapsed to one space and trimmed."""
    return F.trim(F.regexp_replace(F.col(c), _SPACES, " "))


def spelling_key(c: str) -> F.Column:
    """A grouping key under which case and Unicode normal-form variants of ``c`` meet.

    The ICU ``UNICODE_CI`` collation compares canonically equivalent text
    (composed or decomposed accents) and upper or lower case as equal, in the
    JVM; white space differences are tidied first.
    """
    return F.collate(tidy_spelling(c), "UNICODE_CI")


def region_job_counts_merged(fact: DataFrame) -> DataFrame:
    """Counts by region, job title and result with spelling variants merged.

    A region and a job title are shown in their most frequent tidied spelling (ties to
    the smallest) of the whole fact, so each has one name in all rows. ``spellings``
    tells how many raw (region, job title) spellings a row merged. Rows are counted
    first, so all further steps handle one row per spelling.
    """
    spelled = region_job_counts(fact)
    merged = (spelled.groupBy(spelling_key("region").alias("region_key"),
                              spelling_key("job_title").alias("job_title_key"), "res")
              .agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("spellings")))
    for column in ("region", "job_title"):
        names = (spelled.groupBy(spelling_key(column).alias("key"), tidy_spelling(column).alias("name"))
                 .agg(F.sum("cnt").alias("n"))
                 .groupBy("key").agg(F.min(F.struct((-F.col("n")).alias("rarity"), "name"))["name"].alias(column)))
        merged = merged.join(names, merged[f"{column}_key"].eqNullSafe(names["key"])).drop("key")
    return merged.select("region", "job_title", "res", "cnt", "spellings")


def region_job_counts(fact: DataFrame) -> DataFrame:
    """Fact rows counted by region, job title and ``res``, spellings kept apart."""
    return fact.groupBy("region", "job_title", "res").agg(F.count(F.lit(1)).alias("cnt"))


def top_approval_months(monthly_mart: DataFrame, k: int = 10,
                        res: str = RESULT_APPROVED) -> DataFrame:
    """The ``k`` months with the most ``res`` rows; ties by year, then month.

    A limit on a sort plans as a per-task top-k and one small merge.
    """
    return (monthly_mart.where(F.col("res") == F.lit(res))
            .orderBy(F.desc("cnt"), F.asc("c_year"), F.asc("c_month"))
            .limit(k))


def monthly_approval_rate(fact: DataFrame) -> DataFrame:
    """Per creation month: approved rows, all rows and their ratio."""
    approved = F.sum(F.when(F.col("res") == F.lit(RESULT_APPROVED), 1).otherwise(0))
    return (fact.groupBy(*calendar_parts("created"))
            .agg(approved.cast("bigint").alias("approved"), F.count(F.lit(1)).alias("total"))
            .withColumn("approval_rate", F.col("approved") / F.col("total")))


def mart_balance(name: str, mart: DataFrame, fact_rows: F.Column) -> DataFrame:
    """One row: the mart's row count and count total against ``fact_rows``."""
    return (mart.agg(F.count(F.lit(1)).alias("mart_rows"),
                     F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("mart_total"))
            .select(F.lit(name).alias("mart"), "mart_rows", "mart_total",
                    fact_rows.cast("bigint").alias("fact_rows"))
            .withColumn("balanced", F.col("mart_total") == F.col("fact_rows")))
