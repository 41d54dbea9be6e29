"""Jobs on the request file, the topics and the landed rows.

Each job takes ``(spark, data_dir)``. SQL constants beside a job state, for
DuckDB over the same tables, what the job returns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.payload import is_valid, register_payload_field_function
from creditflow.functions.rules import affordability_label as label_rule
from creditflow.functions.rules import decision_result as result_code
from creditflow.functions.timeshift import shift_back
from creditflow.operators import messages as msg
from creditflow.operators import profiles
from creditflow.operators.dedupe import latest_per_key
from creditflow.operators.joins import hot_keys, join_decisions
from creditflow.operators.sampling import sample_rows, with_copy_number
from creditflow.plans import inputs
from creditflow.plans.sql_text import number_sql, result_code_sql
from creditflow import schemas
from creditflow.schemas import HISTORY, LANDING_VALUES
from creditflow.session import new_run_dir
from creditflow.sources.csv_files import read_csv_inferred, write_csv
from creditflow.sources.topics import FileTopic
from creditflow.streaming.dedupe import read_deduped, start_dedupe
from creditflow.streaming.sinks import await_all, parquet_sink

# Request messages with the payload split and parsed (DuckDB).
PARSED_REQUESTS_SQL = f"""
parsed AS (
    SELECT "partition", "offset", key, value, timestamp,
           CASE WHEN value IS NOT NULL THEN decode(value) END AS payload,
           string_split(CASE WHEN value IS NOT NULL THEN decode(value) END, ',') AS parts
    FROM request_messages),
numbered AS (
    SELECT *, parts[1] AS region, parts[2] AS job_title,
           {number_sql('parts[3]')} AS salary,
           {number_sql('parts[4]')} AS loan_amount,
           {number_sql('parts[5]')} AS period,
           CASE WHEN payload IS NULL THEN 'null_value'
                WHEN len(parts) < 5 THEN 'too_few_fields'
                WHEN {number_sql('parts[3]')} IS NULL OR {number_sql('parts[4]')} IS NULL
                     OR {number_sql('parts[5]')} IS NULL THEN 'bad_number'
           END AS problem
    FROM parsed)
"""


def read_requests_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request file with its declared six nullable columns."""
    return inputs.requests(spark, data_dir)


READ_REQUESTS_TYPED_SQL = """
SELECT uuid, region, job_title, CAST(salary AS BIGINT) AS salary,
       CAST(loan_amount AS BIGINT) AS loan_amount, CAST(period AS INTEGER) AS period
FROM loan_requests
"""


def encode_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row as a message: id bytes as key, the payload bytes as value."""
    return msg.encode_requests(inputs.requests(spark, data_dir))


ENCODE_REQUEST_MESSAGES_SQL = """
SELECT encode(uuid) AS key,
       encode(region || ',' || job_title || ',' || CAST(salary AS VARCHAR) || ',' ||
              CAST(loan_amount AS VARCHAR) || ',' || CAST(period AS VARCHAR)) AS value
FROM loan_requests
"""


def decode_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid request messages as typed applications."""
    return msg.decode_requests(inputs.request_messages(spark, data_dir))


DECODE_REQUEST_MESSAGES_SQL = f"""
WITH {PARSED_REQUESTS_SQL}
SELECT "partition", "offset", CASE WHEN key IS NOT NULL THEN decode(key) END AS uuid,
       timestamp AS created, region, job_title, salary, loan_amount, period
FROM numbered WHERE problem IS NULL
"""


def quarantine_bad_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable request messages with the reason, also appended to a quarantine folder."""
    run = new_run_dir(spark, "request-quarantine")
    query = parquet_sink(msg.quarantine_requests(inputs.request_stream(spark, data_dir)),
                         f"{run}/quarantine", f"{run}/checkpoint")
    await_all([query])
    return spark.read.parquet(f"{run}/quarantine")


QUARANTINE_BAD_REQUEST_MESSAGES_SQL = f"""
WITH {PARSED_REQUESTS_SQL}
SELECT "partition", "offset", key, payload, problem AS reason
FROM numbered WHERE problem IS NOT NULL
"""


def decode_decision_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision messages as (partition, offset, id text, decision text)."""
    return msg.decode_decisions(inputs.decision_messages(spark, data_dir))


DECODE_DECISION_MESSAGES_SQL = """
SELECT "partition", "offset",
       CASE WHEN key IS NOT NULL THEN decode(key) END AS uuid,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS target
FROM decision_messages
"""


def extract_payload_fields_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split request payloads in SQL with the registered ``payload_field`` function."""
    fn = register_payload_field_function(spark)
    view = f"request_messages_{uuid.uuid4().hex[:12]}"
    inputs.request_messages(spark, data_dir).createOrReplaceTempView(view)
    fields = ", ".join(f"{fn}(CAST(value AS STRING), {i}) AS f{i}" for i in range(5))
    return spark.sql(f"SELECT `partition`, `offset`, {fields} FROM {view} WHERE value IS NOT NULL")


EXTRACT_PAYLOAD_FIELDS_SQL = """
SELECT "partition", "offset", parts[1] AS f0, parts[2] AS f1, parts[3] AS f2,
       parts[4] AS f3, parts[5] AS f4
FROM (SELECT "partition", "offset", string_split(decode(value), ',') AS parts
      FROM request_messages WHERE value IS NOT NULL)
"""


def affordability_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request labelled by the affordability rule (instalment under 30% of salary)."""
    return inputs.requests(spark, data_dir).withColumn("target", label_rule())


AFFORDABILITY_LABEL_SQL = """
SELECT uuid, region, job_title, salary, loan_amount, period,
       CAST(CASE WHEN salary = 0 OR period = 0 THEN NULL
                 WHEN (CAST(loan_amount AS DOUBLE) / period) / salary < 0.3 THEN 1
                 WHEN (CAST(loan_amount AS DOUBLE) / period) / salary >= 0.3 THEN 0 END
            AS INTEGER) AS target
FROM loan_requests
"""


def decision_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result code (POS or NEG) of every distinct landed decision text."""
    targets = inputs.landing_as_stored(spark, data_dir).select("target").distinct()
    return targets.withColumn("res", result_code("target"))


DECISION_RESULT_SQL = f"""
SELECT target, {result_code_sql('target')} AS res
FROM (SELECT DISTINCT target FROM landing_rows)
"""


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as a headed CSV folder and read it back with inferred types."""
    path = new_run_dir(spark, "history-csv") + "/history"
    write_csv(inputs.history(spark, data_dir), path)
    return read_csv_inferred(spark, path, HISTORY)


EXPORT_HISTORY_CSV_SQL = "SELECT * FROM loan_history"


def publish_request_sample(spark: SparkSession, data_dir: str, fraction: float = 0.001,
                           seed: int = 42) -> DataFrame:
    """One producer round: sample the request file, encode, append to the request topic."""
    rows = with_copy_number(inputs.requests(spark, data_dir))
    kept = sample_rows(rows, fraction, seed, row_id=tuple(rows.columns))
    topic = FileTopic(spark, new_run_dir(spark, "request-topic") + "/topic", "loan-requests")
    topic.append(msg.encode_requests(kept))
    return topic.read().select("key", "value")


def read_request_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the request topic from the earliest offset; messages as stored."""
    run = new_run_dir(spark, "read-topic")
    query = parquet_sink(inputs.request_stream(spark, data_dir), f"{run}/messages",
                         f"{run}/checkpoint")
    await_all([query])
    return spark.read.schema(schemas.ENVELOPE).parquet(f"{run}/messages")


READ_REQUEST_TOPIC_SQL = "SELECT * FROM request_messages"


def landing_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed rows through the external table, refreshed, numbers widened to double."""
    return inputs.landing(spark, data_dir)


LANDING_EXTERNAL_TABLE_SQL = """
SELECT uuid, created, region, job_title, CAST(salary AS DOUBLE) AS salary,
       CAST(loan_amount AS DOUBLE) AS loan_amount, CAST(period AS DOUBLE) AS period, target
FROM landing_rows
"""


def latest_landing_row_per_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed row per id: the newest, ties to the smallest remaining values."""
    return latest_per_key(inputs.landing_as_stored(spark, data_dir), "uuid", "created",
                          LANDING_VALUES)


LATEST_LANDING_ROW_SQL = """
SELECT uuid, created, region, job_title, salary, loan_amount, period, target
FROM (SELECT *, row_number() OVER (
          PARTITION BY uuid
          ORDER BY created DESC, region ASC NULLS FIRST, job_title ASC NULLS FIRST,
                   salary ASC NULLS FIRST, loan_amount ASC NULLS FIRST,
                   period ASC NULLS FIRST, target ASC NULLS FIRST) AS rn
      FROM landing_rows)
WHERE rn = 1
"""


def shift_created_dates(spark: SparkSession, data_dir: str, days: int = 1000,
                        seed: int = 11) -> DataFrame:
    """Every landed row's creation time moved back by a repeatable random amount."""
    rows = with_copy_number(inputs.landing_as_stored(spark, data_dir))
    return rows.select("uuid", "created",
                       shift_back("created", days, seed, *rows.columns).alias("shifted"))


def request_resend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many applications were sent once, twice, ... to the request topic."""
    return profiles.resend_profile(inputs.request_messages(spark, data_dir))


REQUEST_RESEND_PROFILE_SQL = """
SELECT sends, count(*) AS applications, sends * count(*) AS messages
FROM (SELECT key, count(*) AS sends FROM request_messages WHERE key IS NOT NULL GROUP BY key)
GROUP BY sends
"""


def top_landing_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 ids filling the landing files most, with their request copies and share."""
    return profiles.landing_fanout(inputs.landing_as_stored(spark, data_dir))


TOP_LANDING_FANOUT_SQL = """
SELECT uuid, count(*) AS landed_rows, count(DISTINCT created) AS request_copies,
       count(*) / count(DISTINCT created) AS per_copy,
       count(*) / (SELECT count(*) FROM landing_rows) AS share
FROM landing_rows
GROUP BY uuid
ORDER BY landed_rows DESC, uuid
LIMIT 20
"""


def pending_requests_without_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request messages no decision message answers."""
    return profiles.unanswered_requests(inputs.request_messages(spark, data_dir),
                                        inputs.decision_messages(spark, data_dir))


PENDING_REQUESTS_SQL = """
SELECT "partition", "offset", decode(key) AS uuid, timestamp AS created
FROM request_messages r
WHERE key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM decision_messages d WHERE d.key = r.key)
"""


def orphan_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision messages whose key was never sent as a request."""
    return profiles.orphan_decisions(inputs.decision_messages(spark, data_dir),
                                     inputs.request_messages(spark, data_dir))


ORPHAN_DECISIONS_SQL = """
SELECT "partition", "offset",
       CASE WHEN key IS NOT NULL THEN decode(key) END AS uuid,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS target,
       timestamp AS decided
FROM decision_messages d
WHERE key IS NULL
   OR NOT EXISTS (SELECT 1 FROM request_messages r WHERE r.key = d.key)
"""


def approx_distinct_sent_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed message count and a cheap estimate of distinct applications sent."""
    return profiles.sent_applications_estimate(inputs.request_messages(spark, data_dir))


def dedupe_redelivered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request stream without at-least-once redeliveries."""
    run = new_run_dir(spark, "dedupe")
    await_all([start_dedupe(inputs.request_stream(spark, data_dir), f"{run}/deduped",
                            f"{run}/checkpoint")])
    return read_deduped(spark, f"{run}/deduped")


DEDUPE_REDELIVERED_REQUESTS_SQL = """
SELECT key, value, topic, "partition", "offset", timestamp
FROM (SELECT *, row_number() OVER (
          PARTITION BY key, value, timestamp ORDER BY "partition", "offset") AS rn
      FROM request_messages)
WHERE rn = 1
"""


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable request messages per message day (UTC) and reason."""
    messages = inputs.request_messages(spark, data_dir)
    invalid = msg.parse_requests(messages.where(~is_valid(F.col("value").cast("string"))))
    return (invalid.groupBy(F.to_date("timestamp").alias("day"), F.col("problem").alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages")))


QUARANTINE_REASON_SUMMARY_SQL = f"""
WITH {PARSED_REQUESTS_SQL}
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, problem AS reason,
       count(*) AS messages
FROM numbered WHERE problem IS NOT NULL
GROUP BY 1, 2
"""


def decision_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after a request message its decisions come, as shares of all pairs.

    Every (valid request, decision) pair with equal keys counts, as the
    landing join would land it; the running share shows which share a bounded
    join with a given delay would keep.
    """
    requests = inputs.request_messages(spark, data_dir)
    pairs = join_decisions(requests, inputs.decision_messages(spark, data_dir),
                           keep_decided=True, hot=hot_keys(requests))
    return profiles.decision_delay_profile(pairs)


DECISION_LATENCY_PROFILE_SQL = f"""
WITH {PARSED_REQUESTS_SQL},
pairs AS (
    SELECT (epoch_us(d.timestamp) - epoch_us(r.timestamp)) / 1000000.0 AS delay
    FROM numbered r JOIN decision_messages d ON r.key = d.key
    WHERE r.problem IS NULL),
bucketed AS (
    SELECT CASE WHEN delay < 0 THEN 'before_request' WHEN delay < 1 THEN 'under_1s'
                WHEN delay < 60 THEN '1s_to_1m' WHEN delay < 600 THEN '1m_to_10m'
                WHEN delay < 3600 THEN '10m_to_1h' WHEN delay < 86400 THEN '1h_to_1d'
                ELSE 'over_1d' END AS bucket,
           CASE WHEN delay < 0 THEN 1 WHEN delay < 1 THEN 2 WHEN delay < 60 THEN 3
                WHEN delay < 600 THEN 4 WHEN delay < 3600 THEN 5 WHEN delay < 86400 THEN 6
                ELSE 7 END AS bucket_order
    FROM pairs),
counted AS (SELECT bucket, bucket_order, count(*) AS pairs FROM bucketed GROUP BY 1, 2)
SELECT bucket, CAST(bucket_order AS INTEGER) AS bucket_order, pairs,
       pairs / sum(pairs) OVER () AS share,
       sum(pairs) OVER (ORDER BY bucket_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / sum(pairs) OVER () AS cumulative_share
FROM counted
"""
