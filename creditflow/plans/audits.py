"""Jobs that look across the stages of the pipeline for applications gone astray.

Each job takes ``(spark, data_dir)``. SQL constants beside a job state, for DuckDB
over the same tables, what the job returns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.rules import decision_result
from creditflow.operators.contract import candidate_problem
from creditflow.operators.dedupe import first_loaded_per_key, latest_per_key
from creditflow.operators.drift import stability_index
from creditflow.operators.model import FEATURES
from creditflow.plans import inputs
from creditflow.plans.loads import candidates_sql
from creditflow.plans.reports import REPAIR_DUPLICATE_FACT_IDS_SQL
from creditflow.plans.sql_text import result_code_sql
from creditflow.schemas import RESULT_APPROVED, RESULT_DECLINED
from creditflow.session import new_run_dir


def report_conflicting_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications that were both approved and declined, with the decision that came last.

    Every resend is scored again, so answers can differ after a new model. Redelivered
    copies count once; of decisions at the same last moment, a decline prevails.
    """
    decisions = (inputs.decision_messages(spark, data_dir).where("key is not null")
                 .select("key", "value", "timestamp").distinct()
                 .withColumn("value", F.col("value").cast("string"))
                 .select("key", "timestamp", decision_result("value").alias("res")))
    last = F.min(F.struct((-F.unix_micros("timestamp")).alias("newest"), "res"))
    return (decisions.groupBy("key").agg(
                F.count_if(F.col("res") == RESULT_APPROVED).alias("approvals"),
                F.count_if(F.col("res") == RESULT_DECLINED).alias("declines"),
                F.min("timestamp").alias("first_decided"), F.max("timestamp").alias("last_decided"),
                last.alias("last"))
            .where("approvals > 0 and declines > 0")
            .select(F.col("key").cast("string").alias("uuid"), "approvals", "declines", "first_decided",
                    "last_decided", F.col("last.res").alias("last_res")))


CONFLICTING_DECISIONS_SQL = f"""
WITH decided AS (
    SELECT key, timestamp, {result_code_sql('CASE WHEN value IS NOT NULL THEN decode(value) END')} AS res
    FROM (SELECT DISTINCT key, value, timestamp FROM decision_messages WHERE key IS NOT NULL))
SELECT decode(key) AS uuid, count(*) FILTER (WHERE res = 'POS') AS approvals,
       count(*) FILTER (WHERE res = 'NEG') AS declines,
       min(timestamp) AS first_decided, max(timestamp) AS last_decided,
       CASE WHEN max(timestamp) FILTER (WHERE res = 'POS') > max(timestamp) FILTER (WHERE res = 'NEG')
            THEN 'POS' ELSE 'NEG' END AS last_res
FROM decided GROUP BY key
HAVING count(DISTINCT res) = 2
"""


def report_outdated_fact_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications whose result in the fact differs from their latest landed decision.

    The merge never updates a loaded row, so a later decision leaves it behind. Landed
    rows that the merge would quarantine don't count.
    """
    landed = (latest_per_key(inputs.landing(spark, data_dir)).where(candidate_problem().isNull())
              .select("uuid", decision_result("target").alias("landed_res"), F.col("created").alias("landed_created")))
    loaded = first_loaded_per_key(inputs.fact(spark, data_dir)).select("uuid", F.col("res").alias("fact_res"), "load_dt")
    return (loaded.join(landed, "uuid").where("fact_res != landed_res")
            .select("uuid", "fact_res", "landed_res", "landed_created", "load_dt"))


OUTDATED_FACT_RESULTS_SQL = f"""
WITH {candidates_sql()}, loaded AS ({REPAIR_DUPLICATE_FACT_IDS_SQL}),
landed AS (SELECT uuid, created, {result_code_sql('target')} AS res FROM flagged WHERE NOT invalid)
SELECT uuid, loaded.res AS fact_res, landed.res AS landed_res, landed.created AS landed_created, load_dt
FROM loaded JOIN landed USING (uuid)
WHERE loaded.res != landed.res
"""


def trace_application_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application's rows in each stage, and the furthest stage it reached."""
    key = F.col("key").cast("string")
    stages = {
        "file_rows": inputs.requests(spark, data_dir).select("uuid"),
        "requests": inputs.request_messages(spark, data_dir).select(key.alias("uuid")),
        "decisions": inputs.decision_messages(spark, data_dir).select(key.alias("uuid")),
        "landed_rows": inputs.landing(spark, data_dir).select("uuid"),
        "fact_rows": inputs.fact(spark, data_dir).select("uuid"),
    }
    found = reduce(DataFrame.unionByName, [rows.withColumn("stage", F.lit(name)) for name, rows in stages.items()])
    reached = (F.when(F.col("fact_rows") > 0, "loaded").when(F.col("landed_rows") > 0, "landed")
               .when(F.col("decisions") > 0, "decided").when(F.col("requests") > 0, "sent").otherwise("filed"))
    return (found.where("uuid is not null").groupBy("uuid")
            .agg(*[F.count_if(F.col("stage") == name).alias(name) for name in stages])
            .withColumn("reached", reached))


APPLICATION_PROGRESS_SQL = """
WITH found AS (
    SELECT uuid, 'file' AS stage FROM loan_requests
    UNION ALL SELECT decode(key), 'request' FROM request_messages WHERE key IS NOT NULL
    UNION ALL SELECT decode(key), 'decision' FROM decision_messages WHERE key IS NOT NULL
    UNION ALL SELECT uuid, 'landing' FROM landing_rows
    UNION ALL SELECT uuid, 'fact' FROM application_fact),
counted AS (
    SELECT uuid, count(*) FILTER (WHERE stage = 'file') AS file_rows,
           count(*) FILTER (WHERE stage = 'request') AS requests,
           count(*) FILTER (WHERE stage = 'decision') AS decisions,
           count(*) FILTER (WHERE stage = 'landing') AS landed_rows,
           count(*) FILTER (WHERE stage = 'fact') AS fact_rows
    FROM found WHERE uuid IS NOT NULL GROUP BY uuid)
SELECT *, CASE WHEN fact_rows > 0 THEN 'loaded' WHEN landed_rows > 0 THEN 'landed'
               WHEN decisions > 0 THEN 'decided' WHEN requests > 0 THEN 'sent' ELSE 'filed' END AS reached
FROM counted
"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the waiting applications have moved from the history, per model feature.

    A stability index above about 0.25 is commonly read as a reason to train again.
    """
    found = stability_index(inputs.history(spark, data_dir), inputs.requests(spark, data_dir), list(FEATURES),
                            new_run_dir(spark, "drift") + "/history-values")
    return found.select("feature", F.col("old_rows").alias("history_rows"), F.col("new_rows").alias("request_rows"), "psi")


FEATURE_DRIFT_SQL = """
WITH old AS (UNPIVOT (SELECT CAST(salary AS DOUBLE) AS salary, CAST(loan_amount AS DOUBLE) AS loan_amount,
                             CAST(period AS DOUBLE) AS period FROM loan_history)
             ON salary, loan_amount, period INTO NAME feature VALUE v),
new AS (UNPIVOT (SELECT CAST(salary AS DOUBLE) AS salary, CAST(loan_amount AS DOUBLE) AS loan_amount,
                        CAST(period AS DOUBLE) AS period FROM loan_requests)
        ON salary, loan_amount, period INTO NAME feature VALUE v),
summed AS (SELECT feature, v, count(*) OVER (PARTITION BY feature ORDER BY v) AS up_to,
                  count(*) OVER (PARTITION BY feature) AS total FROM old),
edges AS (SELECT DISTINCT feature, min(v) AS edge
          FROM summed, range(1, 10) tenths(i) WHERE up_to * 10 >= i * total GROUP BY feature, i),
bins AS (SELECT feature, unnest(range(0, count(*) + 1)) AS bin, count(*) + 1 AS bins FROM edges GROUP BY feature),
old_bins AS (SELECT feature, (SELECT count(*) FROM edges e WHERE e.feature = old.feature AND edge < v) AS bin FROM old),
new_bins AS (SELECT feature, (SELECT count(*) FROM edges e WHERE e.feature = new.feature AND edge < v) AS bin FROM new),
counted AS (
    SELECT feature, bins, (SELECT count(*) FROM old_bins o WHERE o.feature = b.feature AND o.bin = b.bin) AS h,
           (SELECT count(*) FROM new_bins n WHERE n.feature = b.feature AND n.bin = b.bin) AS r
    FROM bins b),
shares AS (SELECT *, (h + 1) / (sum(h) OVER (PARTITION BY feature) + bins) AS hs,
                  (r + 1) / (sum(r) OVER (PARTITION BY feature) + bins) AS rs FROM counted)
SELECT feature, CAST(sum(h) AS BIGINT) AS history_rows, CAST(sum(r) AS BIGINT) AS request_rows,
       sum((rs - hs) * ln(rs / hs)) AS psi
FROM shares GROUP BY feature
"""
