"""Streaming jobs over the request and decision topics.

Each job takes ``(spark, data_dir)`` and reads the topic tables there as file
streams from the earliest message. Before a join starts, a bounded profile of
both retained topics names their hot keys, which the join deals over many tasks.
Runs use ``availableNow`` triggers, so a job processes everything present and
stops with its checkpoint committed; the same code runs continuously when
started without it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from creditflow import schemas
from creditflow.operators.joins import hot_keys, join_decisions
from creditflow.operators.messages import encode_requests, quarantine_requests
from creditflow.operators.profiles import unanswered_messages
from creditflow.plans import inputs
from creditflow.plans.loads import inserted_sql
from creditflow.plans.messages import PARSED_REQUESTS_SQL
from creditflow.plans.models import published_model
from creditflow.plans.sql_text import result_code_sql
from creditflow.session import apply_job_settings, new_run_dir
from creditflow.sources.landing import read_landing_table, register_landing_table
from creditflow.sources.topics import FileTopic
from creditflow.streaming.bounded_join import landed_pairs, start_bounded_join
from creditflow.streaming.hourly import approval_rate, overdue_alerts, start_approval_rate, start_overdue_alerts
from creditflow.streaming.landing_join import start_landing_join
from creditflow.streaming.merge import start_stream_merge
from creditflow.streaming.recovery import start_recovery
from creditflow.streaming.scoring import decide, start_scorer
from creditflow.streaming.sinks import await_all

# A decision within this time of a request counts as its answer.
MAX_DELAY = dt.timedelta(minutes=10)


def _landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The committed rows of a landing folder, through a refreshed external table."""
    name = register_landing_table(spark, f"landing_{uuid.uuid4().hex[:12]}", landing_dir)
    return read_landing_table(spark, name)


def run_landing_join(spark: SparkSession, data_dir: str, run: str) -> str:
    """Run the landing join over both topics into ``run``; returns the landing folder."""
    apply_job_settings(spark)
    queries = start_landing_join(inputs.request_stream(spark, data_dir),
                                 inputs.decision_stream(spark, data_dir),
                                 f"{run}/landing", f"{run}/quarantine", f"{run}/checkpoints",
                                 hot=hot_keys(inputs.request_messages(spark, data_dir), inputs.decision_messages(spark, data_dir)))
    await_all(queries)
    return f"{run}/landing"


def join_decisions_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-stream join of requests and decisions, landing every matching pair."""
    run = new_run_dir(spark, "landing-join")
    return _landed(spark, run_landing_join(spark, data_dir, run))


# Every (valid request message, decision message) pair with equal keys (DuckDB).
JOINED_SQL = f"""
{PARSED_REQUESTS_SQL.strip()},
joined AS (
    SELECT decode(r.key) AS uuid, r.timestamp AS created, r.region, r.job_title,
           r.salary, r.loan_amount, r.period,
           CASE WHEN d.value IS NOT NULL THEN decode(d.value) END AS target,
           d.timestamp AS decided
    FROM numbered r JOIN decision_messages d ON r.key = d.key
    WHERE r.problem IS NULL)
"""

JOIN_DECISIONS_TO_LANDING_SQL = f"""
WITH {JOINED_SQL}
SELECT uuid, created, region, job_title, salary, loan_amount, period, target FROM joined
"""


def backfill_landing_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the landing folder in one batch from the retained topics."""
    apply_job_settings(spark)
    run = new_run_dir(spark, "backfill")
    requests, decisions = inputs.request_messages(spark, data_dir), inputs.decision_messages(spark, data_dir)
    join_decisions(requests, decisions, hot=hot_keys(requests, decisions)) \
        .write.mode("append").parquet(f"{run}/landing")
    quarantine_requests(requests).write.mode("append").parquet(f"{run}/quarantine")
    return _landed(spark, f"{run}/landing")


def bounded_delay_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing join restricted to decisions at most ten minutes after the request."""
    run = new_run_dir(spark, "bounded-join")
    await_all(start_bounded_join(inputs.request_stream(spark, data_dir), inputs.decision_stream(spark, data_dir),
                                 run, f"{run}/checkpoints", MAX_DELAY))
    return landed_pairs(spark, run)


BOUNDED_DELAY_JOIN_SQL = f"""
WITH {JOINED_SQL}
SELECT uuid, created, region, job_title, salary, loan_amount, period, target FROM joined
WHERE decided >= created AND decided <= created + INTERVAL 10 MINUTE
"""


def alert_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that got no decision within ten minutes, as alerts raised while the topics are read."""
    run = new_run_dir(spark, "overdue")
    await_all([start_overdue_alerts(inputs.request_stream(spark, data_dir), inputs.decision_stream(spark, data_dir),
                                    run, f"{run}/checkpoint", MAX_DELAY)])
    return overdue_alerts(spark, run)


OVERDUE_REQUESTS_SQL = """
WITH newest AS (SELECT greatest((SELECT max(timestamp) FROM request_messages),
                                (SELECT max(timestamp) FROM decision_messages)) AS now),
due AS (SELECT DISTINCT key, timestamp AS created, timestamp + INTERVAL 10 MINUTE AS due
        FROM request_messages WHERE key IS NOT NULL)
SELECT decode(key) AS uuid, created, due FROM due, newest
WHERE due < now AND NOT EXISTS (SELECT 1 FROM decision_messages d
                                WHERE d.key = due.key AND d.timestamp BETWEEN created AND due)
"""


def live_hourly_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of approvals per hour, kept current while decisions arrive."""
    run = new_run_dir(spark, "approval-rate")
    await_all([start_approval_rate(inputs.decision_stream(spark, data_dir), run, f"{run}/checkpoint")])
    return approval_rate(spark, run)


HOURLY_APPROVAL_RATE_SQL = f"""
SELECT date_trunc('hour', timestamp) AS hour, count(*) FILTER (WHERE res = 'POS') AS approved, count(*) AS total,
       count(*) FILTER (WHERE res = 'POS') / count(*) AS approval_rate
FROM (SELECT timestamp, {result_code_sql('CASE WHEN value IS NOT NULL THEN decode(value) END')} AS res
      FROM (SELECT DISTINCT key, value, timestamp FROM decision_messages))
GROUP BY 1
"""


def load_stream_results_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: land the joined topics, merge into the fact, rebuild both marts."""
    run = new_run_dir(spark, "stream-to-marts")
    landing = run_landing_join(spark, data_dir, run)
    wh = inputs.working_warehouse(spark, data_dir, "stream-to-marts")
    wh.merge(_landed(spark, landing))
    monthly, _ = wh.refresh_marts()
    return monthly


LOAD_STREAM_RESULTS_TO_MARTS_SQL = f"""
WITH {JOINED_SQL}, {inserted_sql('joined')},
merged AS (SELECT created, res FROM application_fact UNION ALL SELECT created, res FROM inserted)
SELECT CAST(year(created AT TIME ZONE 'UTC') AS BIGINT) AS c_year,
       CAST(month(created AT TIME ZONE 'UTC') AS BIGINT) AS c_month,
       res, count(*) AS cnt
FROM merged GROUP BY 1, 2, 3
"""


def stream_merge_into_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every micro-batch of the joined topics straight into the fact; returns the fact."""
    apply_job_settings(spark)
    wh = inputs.working_warehouse(spark, data_dir, "stream-merge")
    query = start_stream_merge(inputs.request_stream(spark, data_dir),
                               inputs.decision_stream(spark, data_dir), wh,
                               new_run_dir(spark, "stream-merge") + "/checkpoint",
                               hot=hot_keys(inputs.request_messages(spark, data_dir), inputs.decision_messages(spark, data_dir)))
    await_all([query])
    return wh.fact()


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the published model into a decision topic."""
    model = published_model(spark, data_dir)
    run = new_run_dir(spark, "scorer")
    topic = FileTopic(spark, f"{run}/decisions", "loan-decisions")
    await_all(start_scorer(model, inputs.request_stream(spark, data_dir), topic,
                           f"{run}/quarantine", f"{run}/checkpoints"))
    return topic.read().select("key", "value")


def recover_quarantined_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land undecodable requests after all, with their values from the request file."""
    model = published_model(spark, data_dir)
    run = new_run_dir(spark, "recovery")
    await_all(start_recovery(inputs.request_stream(spark, data_dir), inputs.requests(spark, data_dir), model,
                             f"{run}/landing", f"{run}/quarantine", f"{run}/checkpoints"))
    return _landed(spark, f"{run}/landing")


def decide_missed_requests(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                           decision_topic: str | None = None) -> DataFrame:
    """Decide the requests that the scorer missed, land them, merge them and refresh both marts.

    ``decision_topic`` is the lasting topic's folder; without it the given decisions are
    copied into a run folder first. The new decisions are appended there at the end, so a
    run that failed before decides the same requests again, and the merge loads each once.
    Returns the rows that the fact gained.
    """
    model = published_model(spark, data_dir)
    run = new_run_dir(spark, "missed")
    topic = FileTopic(spark, decision_topic or f"{run}/decisions", "loan-decisions")
    if decision_topic is None:
        inputs.decision_messages(spark, data_dir).write.parquet(topic.path)
    unanswered_messages(inputs.request_messages(spark, data_dir), topic.read()).write.parquet(f"{run}/missed")
    missed = spark.read.schema(schemas.ENVELOPE).parquet(f"{run}/missed")
    made = FileTopic(spark, f"{run}/made", topic.name)
    made.append(decide(model, missed))
    join_decisions(missed, made.read(), hot=hot_keys(missed)).write.parquet(f"{run}/landing")
    wh = inputs.working_warehouse(spark, data_dir, "missed", warehouse=warehouse)
    outcome = wh.merge(_landed(spark, f"{run}/landing"))
    wh.refresh_marts()
    topic.append(made.read().select("key", "value"))
    return outcome.inserted


def decide_and_load_request_file(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the whole request file, decide it, land it, merge it and refresh both marts.

    Returns the rows that the fact gained.
    """
    model = published_model(spark, data_dir)
    run = new_run_dir(spark, "request-file")
    requests = FileTopic(spark, f"{run}/requests", "loan-requests")
    decisions = FileTopic(spark, f"{run}/decisions", "loan-decisions")
    requests.append(encode_requests(inputs.requests(spark, data_dir)))
    await_all(start_scorer(model, requests.read_stream(), decisions, f"{run}/undecided", f"{run}/scorer"))
    await_all(start_landing_join(requests.read_stream(), decisions.read_stream(), f"{run}/landing",
                                 f"{run}/quarantine", f"{run}/join", hot=hot_keys(requests.read())))
    wh = inputs.working_warehouse(spark, data_dir, "request-file", warehouse=warehouse)
    outcome = wh.merge(_landed(spark, f"{run}/landing"))
    wh.refresh_marts()
    return outcome.inserted
