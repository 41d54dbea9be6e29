"""The published threshold against trying every one."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditflow.operators import model as M
from creditflow.operators.sampling import split_parts
from creditflow.plans import inputs, models
from creditflow.session import new_run_dir


def test_the_best_threshold_is_published_with_the_model(spark, sf0001):
    path = new_run_dir(spark, "test-threshold") + "/model"
    report = models.publish_model_with_threshold(spark, sf0001, path).orderBy("percent").collect()
    model = M.load_published(path)
    usable = M.usable_history(inputs.history(spark, sf0001))
    train = split_parts(usable, models.TEST_SHARE, models.SPLIT_SEED).where("part = 'train'")
    scored = [tuple(r) for r in model.transform(train).select(vector_to_array("probability")[1], M.LABEL, "prediction").collect()]
    assert [r["percent"] for r in report] == list(range(1, 100))
    for r in report:
        approved = [label for p, label, _ in scored if p > r["percent"] / 100]
        right, wrong = approved.count(1.0), approved.count(0.0)
        missed = sum(label for _, label, _ in scored) - right
        assert (r["true_approvals"], r["false_approvals"], r["missed_approvals"]) == (right, wrong, missed)
        assert r["f1"] == 2 * right / (2 * right + wrong + missed)
    chosen, = (r for r in report if r["chosen"])
    assert chosen["f1"] == max(r["f1"] for r in report) >= 0.9
    assert all(prediction == (p > chosen["percent"] / 100) for p, _, prediction in scored)


def test_probabilities_at_a_threshold_are_not_above_it(spark):
    class Fixed:
        """Stands for a model: the rows carry their probabilities."""
        transform = staticmethod(lambda rows: rows)

    from pyspark.ml.functions import array_to_vector
    values = [k / 100 for k in range(101)]
    rows = spark.createDataFrame([([1 - p, p], float(i % 2)) for i, p in enumerate(values)], "p array<double>, label double")
    report = M.f1_by_threshold(Fixed, rows.select(array_to_vector(F.col("p")).alias("probability"), "label"))
    for r in report:
        assert r["true_approvals"] + r["false_approvals"] == sum(p > r["percent"] / 100 for p in values)
