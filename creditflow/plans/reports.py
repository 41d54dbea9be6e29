"""Warehouse jobs on the fact: marts, reports, contract checks and repairs.

Each job takes ``(spark, data_dir)``: the folder holding the pipeline's
tables. SQL constants beside a job state, for DuckDB over the same tables,
what the job returns; the tests run them as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import marts
from creditflow.operators.contract import check_fact
from creditflow.operators.dedupe import first_loaded_per_key
from creditflow.plans import inputs


def refresh_monthly_mart(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the monthly mart (year, month, result counts) from the fact."""
    wh = inputs.mart_warehouse(spark, data_dir, "monthly-mart", warehouse)
    return wh.refresh_monthly_mart()


MONTHLY_MART_SQL = """
SELECT CAST(year(created AT TIME ZONE 'UTC') AS BIGINT) AS c_year,
       CAST(month(created AT TIME ZONE 'UTC') AS BIGINT) AS c_month,
       res, count(*) AS cnt
FROM application_fact
GROUP BY 1, 2, 3
"""


def refresh_region_job_mart(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the region/job mart (region, job title, result counts) from the fact."""
    wh = inputs.mart_warehouse(spark, data_dir, "region-job-mart", warehouse)
    return wh.refresh_region_job_mart()


REGION_JOB_MART_SQL = """
SELECT region, job_title, res, count(*) AS cnt
FROM application_fact
GROUP BY 1, 2, 3
"""


def report_top_approval_months(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The ten months with the most approvals, read from the rebuilt monthly mart."""
    return marts.top_approval_months(refresh_monthly_mart(spark, data_dir, warehouse))


TOP_APPROVAL_MONTHS_SQL = f"""
SELECT * FROM ({MONTHLY_MART_SQL}) AS mart
WHERE res = 'POS'
ORDER BY cnt DESC, c_year, c_month
LIMIT 10
"""


def report_region_job_counts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The whole region/job mart as rebuilt from the fact, unordered."""
    return refresh_region_job_mart(spark, data_dir, warehouse)


def monthly_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved share of applications per creation month of the fact."""
    return marts.monthly_approval_rate(inputs.fact(spark, data_dir))


MONTHLY_APPROVAL_RATE_SQL = """
SELECT CAST(year(created AT TIME ZONE 'UTC') AS BIGINT) AS c_year,
       CAST(month(created AT TIME ZONE 'UTC') AS BIGINT) AS c_month,
       CAST(count(*) FILTER (WHERE res = 'POS') AS BIGINT) AS approved,
       count(*) AS total,
       CAST(count(*) FILTER (WHERE res = 'POS') AS DOUBLE) / count(*) AS approval_rate
FROM application_fact
GROUP BY 1, 2
"""


def reconcile_marts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """After a refresh of both marts, check each mart's counts add up to the fact."""
    wh = inputs.mart_warehouse(spark, data_dir, "reconcile", warehouse)
    monthly, region_job = wh.refresh_marts()
    fact_rows = wh.fact().select(F.count(F.lit(1))).scalar()
    return (marts.mart_balance("monthly", monthly, fact_rows)
            .unionByName(marts.mart_balance("region_job", region_job, fact_rows)))


RECONCILE_MARTS_SQL = f"""
WITH f AS (SELECT count(*) AS n FROM application_fact),
     m AS ({MONTHLY_MART_SQL}),
     r AS ({REGION_JOB_MART_SQL})
SELECT 'monthly' AS mart, (SELECT count(*) FROM m) AS mart_rows,
       (SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) FROM m) AS mart_total,
       (SELECT n FROM f) AS fact_rows,
       (SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) FROM m) = (SELECT n FROM f) AS balanced
UNION ALL
SELECT 'region_job', (SELECT count(*) FROM r),
       (SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) FROM r),
       (SELECT n FROM f),
       (SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) FROM r) = (SELECT n FROM f)
"""


def validate_fact_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contract violations of the fact, one row per rule."""
    return check_fact(inputs.fact(spark, data_dir))


VALIDATE_FACT_CONTRACT_SQL = """
SELECT 'not_null_uuid' AS rule, CAST(count(*) FILTER (WHERE uuid IS NULL) AS BIGINT) AS violations FROM application_fact
UNION ALL SELECT 'not_null_load_dt', count(*) FILTER (WHERE load_dt IS NULL) FROM application_fact
UNION ALL SELECT 'not_null_created', count(*) FILTER (WHERE created IS NULL) FROM application_fact
UNION ALL SELECT 'not_null_region', count(*) FILTER (WHERE region IS NULL) FROM application_fact
UNION ALL SELECT 'not_null_job_title', count(*) FILTER (WHERE job_title IS NULL) FROM application_fact
UNION ALL SELECT 'not_null_salary', count(*) FILTER (WHERE salary IS NULL) FROM application_fact
UNION ALL SELECT 'not_null_loan_amount', count(*) FILTER (WHERE loan_amount IS NULL) FROM application_fact
UNION ALL SELECT 'not_null_period', count(*) FILTER (WHERE period IS NULL) FROM application_fact
UNION ALL SELECT 'not_null_res', count(*) FILTER (WHERE res IS NULL) FROM application_fact
UNION ALL SELECT 'max_length_region', count(*) FILTER (WHERE length(region) > 100) FROM application_fact
UNION ALL SELECT 'max_length_job_title', count(*) FILTER (WHERE length(job_title) > 100) FROM application_fact
UNION ALL SELECT 'max_length_res', count(*) FILTER (WHERE length(res) > 3) FROM application_fact
UNION ALL SELECT 'unique_uuid', count(*) FROM (
    SELECT uuid FROM application_fact WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) > 1)
"""


def rewrite_fact_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact so every stored file is ordered by creation time."""
    wh = inputs.working_warehouse(spark, data_dir, "rewrite-fact", with_fact=False)
    return wh.replace_fact(inputs.fact(spark, data_dir))


REWRITE_FACT_SORTED_SQL = "SELECT * FROM application_fact"


def repair_duplicate_fact_ids(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Keep the first-loaded row of every id stored more than once; replace the fact."""
    wh = inputs.working_warehouse(spark, data_dir, "repair-fact", with_fact=warehouse is not None, warehouse=warehouse)
    stored = wh.fact() if warehouse else inputs.fact(spark, data_dir)
    return wh.replace_fact(first_loaded_per_key(stored))


REPAIR_DUPLICATE_FACT_IDS_SQL = """
SELECT uuid, load_dt, created, region, job_title, salary, loan_amount, period, res
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY uuid
        ORDER BY load_dt, created, region, job_title,
                 salary, loan_amount, period, res) AS rn
    FROM application_fact)
WHERE rn = 1
"""


def fact_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day (UTC): rows loaded, approvals, and how old the loaded applications were."""
    fact = inputs.fact(spark, data_dir)
    age_days = (F.unix_micros("load_dt") - F.unix_micros("created")) / F.lit(86_400_000_000.0)
    return fact.groupBy(F.to_date("load_dt").alias("load_day")).agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_if(F.col("res") == "POS").cast("bigint").alias("approved"),
        F.min("created").alias("oldest_created"),
        F.max("created").alias("newest_created"),
        F.avg(age_days).alias("mean_age_days"))


FACT_FRESHNESS_REPORT_SQL = """
SELECT CAST(load_dt AT TIME ZONE 'UTC' AS DATE) AS load_day, count(*) AS loaded_rows,
       count(*) FILTER (WHERE res = 'POS') AS approved,
       min(created) AS oldest_created, max(created) AS newest_created,
       avg((epoch_us(load_dt) - epoch_us(created)) / 86400000000.0) AS mean_age_days
FROM application_fact
GROUP BY 1
"""


def report_region_job_spellings_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals and rejections by region and job title with spelling variants merged.

    The region/job mart keeps every spelling apart, as stored; this report
    merges case, white space and Unicode normal-form variants, so 'NORTHMERE',
    ' Northmere ' and 'Northmere' count as one region.
    """
    return marts.region_job_counts_merged(inputs.fact(spark, data_dir))


REGION_JOB_SPELLINGS_MERGED_SQL = """
WITH tidy AS (
    SELECT trim(regexp_replace(region, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS region,
           trim(regexp_replace(job_title, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS job_title,
           region AS raw_region, job_title AS raw_job, res
    FROM application_fact),
keyed AS (
    SELECT *, lower(nfc_normalize(region)) AS region_key,
           lower(nfc_normalize(job_title)) AS job_key
    FROM tidy),
region_names AS (
    SELECT region_key, region, row_number() OVER (
               PARTITION BY region_key ORDER BY count(*) DESC, region) AS rn
    FROM keyed GROUP BY region_key, region),
job_names AS (
    SELECT job_key, job_title, row_number() OVER (
               PARTITION BY job_key ORDER BY count(*) DESC, job_title) AS rn
    FROM keyed GROUP BY job_key, job_title),
counted AS (
    SELECT region_key, job_key, res, count(*) AS cnt,
           count(DISTINCT (raw_region, raw_job)) AS spellings
    FROM keyed GROUP BY region_key, job_key, res)
SELECT r.region, j.job_title, c.res, c.cnt, c.spellings
FROM counted c
JOIN region_names r ON r.region_key = c.region_key AND r.rn = 1
JOIN job_names j ON j.job_key = c.job_key AND j.rn = 1
"""
