"""Jobs on single decisions: what caused them, and how long they stood.

Each job takes ``(spark, data_dir)``. SQL constants beside a job state, for DuckDB
over the same tables, what the job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.operators import decisions
from creditflow.plans import inputs
from creditflow.plans.messages import PARSED_REQUESTS_SQL
from creditflow.plans.sql_text import result_code_sql
from creditflow.session import new_run_dir


def pair_decisions_with_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each decision once, with the request that caused it."""
    paired = decisions.pair_with_causes(inputs.request_messages(spark, data_dir), inputs.decision_messages(spark, data_dir))
    folder = new_run_dir(spark, "caused-decisions") + "/landing"
    paired.write.parquet(folder)
    return spark.read.schema(paired.schema).parquet(folder)


PAIR_DECISIONS_WITH_REQUESTS_SQL = f"""
WITH {PARSED_REQUESTS_SQL.strip()}
SELECT d."partition", d."offset", decode(d.key) AS uuid, r.timestamp AS created, d.timestamp AS decided,
       r.region, r.job_title, r.salary, r.loan_amount, r.period,
       CASE WHEN d.value IS NOT NULL THEN decode(d.value) END AS target
FROM decision_messages d JOIN numbered r ON r.key = d.key AND r.timestamp <= d.timestamp AND r.problem IS NULL
QUALIFY row_number() OVER (PARTITION BY d."partition", d."offset"
                           ORDER BY r.timestamp DESC, r."offset" DESC, r."partition" DESC) = 1
"""


def decision_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each application stood approved or declined."""
    return decisions.decision_periods(inputs.decision_messages(spark, data_dir))


DECISION_HISTORY_PERIODS_SQL = f"""
WITH moments AS (
    SELECT key, timestamp, min({result_code_sql('CASE WHEN value IS NOT NULL THEN decode(value) END')}) AS res
    FROM decision_messages WHERE key IS NOT NULL GROUP BY key, timestamp),
changes AS (
    SELECT * FROM moments
    QUALIFY coalesce(lag(res) OVER (PARTITION BY key ORDER BY timestamp) <> res, true))
SELECT decode(key) AS uuid, timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY key ORDER BY timestamp) AS valid_to, res
FROM changes
"""
