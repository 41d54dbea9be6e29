"""Decisions with their causes and periods, against plain loops over made-up topics."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from creditflow import schemas
from creditflow.operators.decisions import decision_periods, pair_with_causes
from creditflow.operators.nearest import with_nearest
from creditflow.plans import decisions
from tests.compare import assert_same_rows, duck

START = dt.datetime(2024, 1, 1, 23, 50)


@pytest.fixture(scope="module")
def topics():
    """Few keys and moments, so that ties, days without requests and undecodable requests are common."""
    rng = random.Random(2)

    def messages(name, values, n):
        return [(rng.choice([b"a", b"b", b"\xff", None]), rng.choice(values), name, rng.randint(0, 2), offset,
                 START + dt.timedelta(minutes=5 * rng.randint(0, 5), days=rng.choice([0, 0, 1, 7]))) for offset in range(n)]

    return (messages("loan-requests", [b"N,J,1,2,3", b"S,K,4,5,6", b"no fields", None], 60),
            messages("loan-decisions", [b"1", b"0", b"1.0", b" 1", None], 80))


def test_each_decision_gets_the_latest_request_before_it(spark, topics):
    sent, decided = topics
    wanted = []
    for key, value, _, partition, offset, at in decided:
        causes = [(t, o, p, v) for k, v, _, p, o, t in sent if k == key and k is not None and t <= at and v and v.count(b",") == 4]
        if causes:
            t, _, _, v = max(causes)
            wanted.append((partition, offset, t, at, v[:1].decode(), None if value is None else value.decode()))
    found = pair_with_causes(spark.createDataFrame(sent, schemas.ENVELOPE), spark.createDataFrame(decided, schemas.ENVELOPE))
    rows = [(r["partition"], r["offset"], r["created"], r["decided"], r["region"], r["target"]) for r in found.collect()]
    assert sorted(rows, key=repr) == sorted(wanted, key=repr)


def test_periods_follow_each_other_without_gaps(spark, topics):
    found = decision_periods(spark.createDataFrame(topics[1], schemas.ENVELOPE)).collect()
    by_key = {}
    for r in sorted(found, key=lambda r: r["valid_from"]):
        by_key.setdefault(r["uuid"], []).append(r)
    assert len(by_key) == 3
    for periods in by_key.values():
        assert all(a["valid_to"] == b["valid_from"] and a["res"] != b["res"] for a, b in zip(periods, periods[1:]))
        assert periods[-1]["valid_to"] is None


def test_a_hot_key_is_spread_over_its_days(spark):
    rows = spark.range(5000).select(F.when(F.col("id") >= 0, "hot").alias("key"), F.timestamp_seconds(F.col("id") * 7200).alias("at"), "id")
    found = with_nearest(rows, "key", "at", "id", "before")
    assert found.where("before = id - 1").count() == 4999
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(key#\d+, _day#\d+", plan)


@pytest.mark.parametrize("job, sql", [
    (decisions.pair_decisions_with_requests, decisions.PAIR_DECISIONS_WITH_REQUESTS_SQL),
    (decisions.decision_history_periods, decisions.DECISION_HISTORY_PERIODS_SQL)])
def test_jobs_return_what_their_sql_states(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), duck(sf0001), sql)
