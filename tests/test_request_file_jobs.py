"""The jobs that work from the request file: recovering undecodable requests and the full run."""

import datetime as dt

from pyspark.sql import functions as F

from creditflow import schemas
from creditflow.functions.payload import is_valid
from creditflow.operators.marts import region_job_counts_merged
from creditflow.plans import inputs, streams
from creditflow.plans.models import published_model
from creditflow.session import new_run_dir
from creditflow.sources.topics import FileTopic
from creditflow.streaming.recovery import start_recovery
from creditflow.streaming.sinks import await_all


def test_recovered_requests_are_the_undecodable_ones_in_the_file(spark, sf001):
    found = streams.recover_quarantined_requests(spark, sf001)
    invalid = inputs.request_messages(spark, sf001).where(
        F.col("key").isNotNull() & ~is_valid(F.col("value").cast("string")))
    whole = {}
    for row in inputs.requests(spark, sf001).collect():
        if None not in tuple(row):
            whole.setdefault(row["uuid"].encode(), set()).add(
                (row["region"], row["job_title"], float(row["salary"]), float(row["loan_amount"]), float(row["period"])))
    expected = sorted((bytes(m["key"]).decode(), m["timestamp"], *values)
                      for m in invalid.collect() for values in whole.get(bytes(m["key"]), ()))
    rows = found.collect()
    assert expected and sorted(tuple(r)[:-1] for r in rows) == expected
    decided = [(r["target"], r["loan_amount"] / r["period"] / r["salary"] < 0.3) for r in rows
               if r["salary"] > 0 and r["period"] > 0]
    assert sum((target == "1") != rule for target, rule in decided) <= max(5, len(decided) / 10)


def test_recovery_lands_each_message_once(spark, sf001):
    run = new_run_dir(spark, "test-recovery")
    topic = FileTopic(spark, f"{run}/requests", "loan-requests")
    # Made-up messages: two with a comma too many, of which one is in the file, one valid, one empty.
    topic.append(spark.createDataFrame(
        [(b"a", b"North,Cook, senior,10,20,30"), (b"x", b"North,Cook, senior,10,20,30"),
         (b"b", b"North,Cook,10,20,30"), (b"c", None)], "key binary, value binary"))
    applications = spark.createDataFrame(
        [("a", "North", "Cook, senior", 10, 20, 30)] * 2 + [("b", "North", "Cook", 10, 20, 30), ("c", None, "Cook", 10, 20, 30)],
        "uuid string, region string, job_title string, salary int, loan_amount int, period int")
    model = published_model(spark, sf001)
    for _ in range(2):
        await_all(start_recovery(topic.read_stream(), applications, model, f"{run}/landing", f"{run}/quarantine", f"{run}/ckpt"))
        landed = spark.read.schema(schemas.LANDING).parquet(f"{run}/landing").collect()
        assert [(r["uuid"], r["job_title"]) for r in landed] == [("a", "Cook, senior")]
        left = spark.read.parquet(f"{run}/quarantine").collect()
        assert sorted(bytes(r["key"]) for r in left) == [b"c", b"x"]


def test_whole_request_file_reaches_the_fact_and_marts(spark, sf001):
    warehouse = new_run_dir(spark, "test-request-file") + "/warehouse"
    inserted = streams.decide_and_load_request_file(spark, sf001, warehouse)
    held = inputs.fact(spark, sf001).select("uuid")
    assert 0 < inserted.count() == inserted.select("uuid").distinct().count()
    assert inserted.join(held, "uuid").isEmpty()
    assert inserted.select("created", "load_dt").distinct().count() == 1
    wh = inputs.working_warehouse(spark, sf001, "test", warehouse=warehouse)
    total = wh.fact().count()
    assert total == held.count() + inserted.count()
    for mart in (wh.monthly_mart(), wh.region_job_mart()):
        assert mart.agg(F.sum("cnt")).first()[0] == total


def test_merged_spellings_give_each_region_one_name(spark):
    now = dt.datetime(2024, 1, 1)
    rows = [("NORTH", "Cook", "POS"), ("North", "cook", "NEG"), ("North", "Cook", "NEG"), (" North", "Baker", "POS")]
    fact = spark.createDataFrame([(*r, now) for r in rows], "region string, job_title string, res string, created timestamp")
    found = sorted(tuple(r) for r in region_job_counts_merged(fact).collect())
    assert found == [("North", "Baker", "POS", 1, 1), ("North", "Cook", "NEG", 2, 2), ("North", "Cook", "POS", 1, 1)]
