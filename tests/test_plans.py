"""Physical plans: no Python in the hot paths, pruned scans, two-stage aggregates."""

import datetime as dt

from creditflow.operators.dedupe import latest_per_key
from creditflow.operators.joins import join_decisions
from creditflow.operators.marts import monthly_counts
from creditflow.operators.messages import valid_request_fields
from creditflow.operators.model import score
from creditflow.operators.warehouse import fact_rows
from creditflow.plans import inputs
from creditflow.plans.models import published_model


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_and_decode_stay_in_the_jvm(spark, sf0001):
    joined = join_decisions(inputs.request_messages(spark, sf0001),
                            inputs.decision_messages(spark, sf0001))
    plan = _plan(joined)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_row_aggregates_before_the_shuffle(spark, sf0001):
    plan = _plan(latest_per_key(inputs.landing_as_stored(spark, sf0001)))
    assert "partial_min" in plan


def test_mart_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(monthly_counts(inputs.fact(spark, sf0001)))
    assert "ReadSchema: struct<created:timestamp,res:string>" in plan


PYTHON_OPERATORS = ("EvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "PythonUDF")


def test_scoring_and_merge_plans_run_no_python(spark, sf001):
    model = published_model(spark, sf001)
    scored = score(model, valid_request_fields(inputs.request_messages(spark, sf001)))
    landed = latest_per_key(inputs.landing(spark, sf001))
    rows = fact_rows(landed, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    for df in (scored, rows):
        plan = _plan(df)
        assert not any(op in plan for op in PYTHON_OPERATORS), plan
