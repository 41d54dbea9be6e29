"""The approval model: training, the gate, publishing and SQL scoring."""

import math

import pytest
from pyspark.sql import functions as F

from creditflow.functions.payload import register_score_function
from creditflow.operators import model as M
from creditflow.operators.messages import parse_requests
from creditflow.plans import inputs
from creditflow.plans.models import train_and_gate
from creditflow.session import new_run_dir


@pytest.fixture(scope="module")
def trained(spark, sf001):
    path = new_run_dir(spark, "test-model") + "/model"
    outcome = train_and_gate(inputs.history(spark, sf001), path)
    return outcome, path


def test_training_passes_the_gate_with_expected_signs(trained):
    outcome, path = trained
    assert outcome["published"] and outcome["mean_f1"] >= 0.94
    assert outcome["holdout_f1"] >= 0.9
    assert outcome["coef_salary"] > 0 and outcome["coef_period"] > 0
    assert outcome["coef_loan_amount"] < 0
    assert M.load_published(path) is not None


def test_reloaded_model_and_sql_function_predict_the_same(spark, sf001, trained):
    _, path = trained
    model = M.load_published(path)
    valid = parse_requests(inputs.request_messages(spark, sf001)) \
        .where(F.col("problem").isNull()).select("partition", "offset", *M.FEATURES)
    by_model = {(r["partition"], r["offset"]): int(r["prediction"])
                for r in M.score(model, valid).collect()}
    reloaded = M.load_published(path)
    assert {(r["partition"], r["offset"]): int(r["prediction"])
            for r in M.score(reloaded, valid).collect()} == by_model
    c = M.coefficients(model)
    fn = register_score_function(spark, c.weights, c.intercept)
    inputs.request_messages(spark, sf001).createOrReplaceTempView("scored_messages")
    by_sql = {(r["partition"], r["offset"]): r["d"] for r in spark.sql(
        f"SELECT `partition`, `offset`, {fn}(CAST(value AS STRING)) AS d FROM scored_messages")
        .collect()}
    for k, v in by_sql.items():
        assert v == by_model.get(k)


def test_gate_thresholds():
    assert M.passes_gate(0.94) and not M.passes_gate(0.9399)
    assert not M.passes_gate(math.nan)


def test_rejected_model_keeps_the_earlier_one(spark, sf001, trained):
    _, path = trained
    before = M.coefficients(M.load_published(path))
    outcome = train_and_gate(inputs.history(spark, sf001), path, min_f1=1.01)
    assert not outcome["published"]
    assert M.coefficients(M.load_published(path)) == before


def test_f1_is_nan_without_positives(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    assert math.isnan(M.class_one_metrics(df).first()["f1"])
