"""Hourly reports over topics whose messages arrive late, against the same rule on all messages at once."""

import datetime as dt
import random

import duckdb
import pytest

from creditflow import schemas
from creditflow.plans import streams
from creditflow.session import new_run_dir
from creditflow.sources.topics import FileTopic
from creditflow.streaming import hourly
from creditflow.streaming.sinks import await_all
from tests.compare import assert_same_rows, duck

START = dt.datetime(2024, 1, 1, 22, 0)
WAIT = dt.timedelta(minutes=10)


class Topics:
    """Runs SQL over all messages that the topics hold at that moment."""

    def __init__(self, **topics: FileTopic):
        self.topics = topics

    def execute(self, sql: str):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name, topic in self.topics.items():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{topic.path}/*.parquet'")
        return con.execute(sql)


def _stop(*_):
    raise RuntimeError("stopped")


def test_reports_hold_after_every_batch_and_a_failure(spark, monkeypatch):
    rng, run = random.Random(5), new_run_dir(spark, "test-hourly")
    requests, decisions = (FileTopic(spark, f"{run}/{name}", name) for name in ("requests", "decisions"))
    topics = Topics(request_messages=requests, decision_messages=decisions)

    def messages(values, latest):
        # Made-up messages: few keys, times around full hours and midnight, some days late, some twice.
        rows = [(rng.choice([b"a", b"b", b"c", None]), rng.choice(values), "topic", 0, offset,
                 START + dt.timedelta(minutes=rng.choice([0, 1, 9, 10, 11, 59, 60, 61, 119, 120]) + 60 * rng.randint(0, latest)))
                for offset in range(8)]
        return spark.createDataFrame(rows + rows[:2], schemas.ENVELOPE)

    for latest in (3, 0, 30, 5):
        messages([b"payload", None], latest).coalesce(1).write.mode("append").parquet(requests.path)
        messages([b"1", b"0", b" 1", None], latest).coalesce(1).write.mode("append").parquet(decisions.path)

        def read_on():
            await_all([hourly.start_overdue_alerts(requests.read_stream(), decisions.read_stream(), f"{run}/alerts",
                                                   f"{run}/alerts-checkpoint", WAIT)])
            await_all([hourly.start_approval_rate(decisions.read_stream(), f"{run}/rate", f"{run}/rate-checkpoint")])

        if latest == 30:  # the job dies after storing the messages
            with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
                patch.setattr(hourly, "overdue_requests", _stop)
                read_on()
        read_on()
        assert_same_rows(hourly.overdue_alerts(spark, f"{run}/alerts"), topics, streams.OVERDUE_REQUESTS_SQL)
        assert_same_rows(hourly.approval_rate(spark, f"{run}/rate"), topics, streams.HOURLY_APPROVAL_RATE_SQL)


@pytest.mark.parametrize("job, sql", [(streams.alert_overdue_requests, streams.OVERDUE_REQUESTS_SQL),
                                      (streams.live_hourly_approval_rate, streams.HOURLY_APPROVAL_RATE_SQL)])
def test_jobs_return_what_their_sql_states(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), duck(sf0001), sql)
