"""Jobs that bring the fact up to date: outdated results, and requests that were never decided."""

import pytest
from pyspark.sql import functions as F

from creditflow.operators.contract import candidate_problem
from creditflow.operators.dedupe import latest_per_key
from creditflow.operators.warehouse import Warehouse
from creditflow.plans import inputs, streams
from creditflow.session import new_run_dir


def _marts_add_up(wh):
    return all(mart.agg(F.sum("cnt")).first()[0] == wh.fact().count() for mart in (wh.monthly_mart(), wh.region_job_mart()))


def _stop(*_):
    raise RuntimeError("stopped")


def test_missed_requests_are_decided_and_loaded_once(spark, sf001):
    run = new_run_dir(spark, "test-missed")
    warehouse, topic = f"{run}/warehouse", f"{run}/decisions"
    inputs.decision_messages(spark, sf001).write.parquet(topic)
    inserted = streams.decide_missed_requests(spark, sf001, warehouse, topic).collect()

    decided = inputs.decision_messages(spark, sf001).where("key is not null").select("key").distinct()
    sent = streams.join_decisions(inputs.request_messages(spark, sf001), inputs.request_messages(spark, sf001).where("key is not null")
                                  .dropDuplicates(["key"]))
    missed = sent.join(decided.select(F.col("key").cast("string").alias("uuid")), "uuid", "left_anti")
    wanted = (latest_per_key(missed, "uuid", "created").where(candidate_problem().isNull())
              .join(inputs.fact(spark, sf001).select("uuid"), "uuid", "left_anti"))
    columns = ["uuid", "created", "region", "job_title", "salary", "loan_amount"]
    assert sorted(tuple(r[c] for c in columns) for r in inserted) == sorted(tuple(r[c] for c in columns) for r in wanted.collect())
    judged = [(r["res"] == "POS") == (r["loan_amount"] / r["period"] / r["salary"] < 0.3)
              for r in inserted if r["salary"] > 0 and r["period"] > 0]
    assert judged and judged.count(False) <= max(5, len(judged) / 10)

    messages = spark.read.parquet(topic).count()
    assert messages > inputs.decision_messages(spark, sf001).count()
    assert streams.decide_missed_requests(spark, sf001, warehouse, topic).isEmpty()
    assert spark.read.parquet(topic).count() == messages
    assert _marts_add_up(Warehouse(spark, warehouse))
