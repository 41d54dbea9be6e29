"""Jobs without expected-result SQL, checked by their laws and against brute force."""

from pyspark.sql import functions as F

from creditflow.operators.messages import parse_requests
from creditflow.plans import inputs, messages, models, streams


def _rule(salary="salary", amount="loan_amount", period="period"):
    ratio = F.try_divide(F.try_divide(F.col(amount), F.col(period)), F.col(salary))
    return (ratio < 0.3).cast("int")


def test_stream_scorer_decides_every_valid_message(spark, sf001):
    decisions = streams.score_request_stream(spark, sf001)
    parsed = parse_requests(inputs.request_messages(spark, sf001))
    valid = parsed.where(F.col("problem").isNull())
    assert decisions.count() == valid.count()
    assert {r["value"] for r in decisions.select("value").distinct().collect()} <= {b"0", b"1"}
    with_rule = valid.where(F.col("key").isNotNull()).select(
        "key", _rule().alias("rule")).distinct()
    joined = decisions.join(with_rule, "key").where(F.col("rule").isNotNull())
    agree = joined.where(F.col("value").cast("string").cast("int") == F.col("rule")).count()
    assert agree / joined.count() >= 0.9


def test_batch_decisions_agree_with_the_rule(spark, sf001):
    decided = models.batch_decide_requests(spark, sf001)
    requests = inputs.requests(spark, sf001)
    scorable = requests.where(F.col("salary").isNotNull() & F.col("loan_amount").isNotNull()
                              & F.col("period").isNotNull())
    assert decided.count() == scorable.count()
    agreement = models.model_rule_agreement(spark, sf001).first()
    assert agreement["agreement"] >= 0.9
    assert agreement["agree_rows"] <= agreement["compared_rows"] <= scorable.count()


def test_cross_validation_and_holdout_laws(spark, sf001):
    folds = models.cross_validate_f1(spark, sf001).collect()
    assert [r["fold"] for r in folds] == [1, 2, 3, 4, 5]
    assert all(r["f1"] >= 0.9 for r in folds)
    usable = models.assemble_features(spark, sf001).count()
    assert sum(r["test_rows"] for r in folds) == usable
    holdout = models.holdout_f1_report(spark, sf001).first()
    p, r = holdout["precision"], holdout["recall"]
    assert abs(holdout["f1"] - 2 * p * r / (p + r)) < 1e-12
    split = models.split_train_test(spark, sf001)
    assert holdout["holdout_rows"] == split.where(F.col("part") == "test").count()
    assert holdout["accuracy"] >= 0.9


def test_distinct_estimate_is_close_and_bounded(spark, sf001):
    row = messages.approx_distinct_sent_applications(spark, sf001).first()
    keyed = inputs.request_messages(spark, sf001).where(F.col("key").isNotNull())
    exact = keyed.select("key").distinct().count()
    assert row["messages"] == keyed.count()
    assert abs(row["distinct_keys"] - exact) <= 0.05 * exact
    assert row["distinct_keys"] <= row["messages"]
