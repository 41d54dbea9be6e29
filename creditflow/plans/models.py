"""Model jobs: train and gate the approval model, evaluate it and score with it.

Each job takes ``(spark, data_dir)``. Fits run on MLlib across the cluster;
only fold metrics and four coefficients come back to the driver.
"""

from __future__ import annotations

import hashlib
import statistics
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.payload import register_score_function
from creditflow.functions.rules import affordability_label
from creditflow.operators import model as M
from creditflow.operators.sampling import assign_folds, split_parts
from creditflow.operators.synth import synthesize
from creditflow.plans import inputs
from creditflow.session import new_run_dir, work_root
from creditflow.sources.csv_files import read_csv_inferred, write_csv
from creditflow.sources.tables import table_path

SPLIT_SEED = 42
TEST_SHARE = 0.2
FOLDS = 5

TRAINING_SCHEMA = (
    "mean_f1 double, holdout_f1 double, folds int, train_rows bigint, holdout_rows bigint, "
    "coef_salary double, coef_loan_amount double, coef_period double, intercept double, "
    "published boolean")


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.usable_history(inputs.history(spark, data_dir))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_parts(_usable(spark, data_dir), TEST_SHARE, SPLIT_SEED)


def train_and_gate(history: DataFrame, model_path: str, min_f1: float = M.MIN_MEAN_F1,
                   seed: int = SPLIT_SEED, folds: int = FOLDS, choose_threshold: bool = False) -> dict:
    """Fit on the training share, cross-validate over all usable rows, publish if it passes.

    The history is read once and kept (memory, then disk) across the six
    fits, which run as concurrent Spark jobs. A rejected model leaves
    whatever was published at ``model_path``. With ``choose_threshold`` the model is
    published with the threshold that gives its training share the best F1, and
    ``thresholds`` reports all of them; otherwise it approves above a half.
    """
    usable = M.spread(M.usable_history(history)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = split_parts(usable, TEST_SHARE, seed)
        train = parts.where(F.col("part") == "train")
        holdout = parts.where(F.col("part") == "test")
        with ThreadPoolExecutor(max_workers=1) as pool:
            cv_future = pool.submit(M.cross_validate, assign_folds(usable, folds, seed), folds)
            counts = holdout.agg(F.count(F.lit(1)).alias("n")).first()["n"], train.count()
            holdout_rows, train_rows = counts
            model = M.fit_approval_model(train, train_rows)
            holdout_f1 = M.class_one_metrics(M.score(model, holdout)).first()["f1"]
            cv = cv_future.result()
        mean_f1 = statistics.fmean(r["f1"] for r in cv)
        thresholds = M.f1_by_threshold(model, train) if choose_threshold else []
        if choose_threshold:
            model = M.with_best_threshold(model, thresholds)
        published = M.passes_gate(mean_f1, min_f1)
        if published:
            M.publish(model, model_path)
        c = M.coefficients(model)
        return {"mean_f1": float(mean_f1), "holdout_f1": float(holdout_f1), "folds": folds,
                "train_rows": train_rows, "holdout_rows": holdout_rows,
                "coef_salary": c.salary, "coef_loan_amount": c.loan_amount,
                "coef_period": c.period, "intercept": c.intercept, "published": published,
                "thresholds": thresholds}
    finally:
        usable.unpersist()


def model_path_for(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on ``data_dir``'s history is published."""
    digest = hashlib.md5(table_path(data_dir, "loan_history").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/models/approval-{digest}"


def published_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The published model for ``data_dir``'s history, training it first if needed."""
    path = model_path_for(spark, data_dir)
    model = M.load_published(path)
    if model is None:
        outcome = train_and_gate(inputs.history(spark, data_dir), path)
        if not outcome["published"]:
            raise RuntimeError(f"model rejected by the gate: mean F1 {outcome['mean_f1']:.4f}")
        model = M.load_published(path)
    return model


def train_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, cross-validate and gate the approval model; publish it when it passes."""
    outcome = train_and_gate(inputs.history(spark, data_dir), model_path_for(spark, data_dir))
    outcome.pop("thresholds")
    return spark.createDataFrame([outcome], TRAINING_SCHEMA)


def publish_model_with_threshold(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Publish the model with the threshold that decides best; returns the F1 of every threshold."""
    outcome = train_and_gate(inputs.history(spark, data_dir), model_path or new_run_dir(spark, "threshold") + "/model",
                             choose_threshold=True)
    return spark.createDataFrame(outcome["thresholds"], "percent int, true_approvals bigint, false_approvals bigint, "
                                                        "missed_approvals bigint, f1 double, chosen boolean")


def train_from_csv(spark: SparkSession, csv_path: str, model_path: str) -> dict:
    """Train on a headed CSV of labelled history and publish to ``model_path`` if the gate passes."""
    return train_and_gate(read_csv_inferred(spark, csv_path), model_path)


def publish_model_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from the history as CSV, publish to a path, load the model from there and decide.

    Returns the stored target and the model's decision for every usable history row.
    """
    run = new_run_dir(spark, "model-from-csv")
    write_csv(inputs.history(spark, data_dir), f"{run}/history")
    outcome = train_from_csv(spark, f"{run}/history", f"{run}/model")
    if not outcome["published"]:
        raise RuntimeError(f"model rejected by the gate: mean F1 {outcome['mean_f1']:.4f}")
    decided = M.score(M.load_published(f"{run}/model"), _usable(spark, data_dir))
    return decided.select("uuid", F.col(M.LABEL).cast("int").alias("target"),
                          F.col("prediction").cast("int").alias("decision"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input rows: three unscaled features and a numeric label."""
    return M.assemble_features(inputs.history(spark, data_dir))


ASSEMBLE_FEATURES_SQL = """
SELECT uuid, [CAST(salary AS DOUBLE), CAST(loan_amount AS DOUBLE), CAST(period AS DOUBLE)]
           AS features,
       CAST(target AS DOUBLE) AS label
FROM loan_history
WHERE salary IS NOT NULL AND loan_amount IS NOT NULL AND period IS NOT NULL
  AND target IS NOT NULL
"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable history row's part, 'train' or 'test', seeded 80/20."""
    return _split(spark, data_dir).select("uuid", "part")


def fit_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training share, save the model, report its coefficients."""
    train = _split(spark, data_dir).where(F.col("part") == "train")
    rows = train.count()
    model = M.fit_approval_model(train, rows)
    M.publish(model, new_run_dir(spark, "fit") + "/model")
    c = M.coefficients(model)
    return spark.createDataFrame(
        [(c.salary, c.loan_amount, c.period, c.intercept, rows)],
        "coef_salary double, coef_loan_amount double, coef_period double, intercept double, "
        "train_rows bigint")


def cross_validate_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 F1 of each of five folds over all usable history rows."""
    usable = M.spread(_usable(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = M.cross_validate(assign_folds(usable, FOLDS, SPLIT_SEED), FOLDS)
    finally:
        usable.unpersist()
    return spark.createDataFrame(results, "fold int, test_rows bigint, f1 double")


def holdout_f1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of the training fit on the 20% holdout."""
    parts = _split(spark, data_dir)
    train = parts.where(F.col("part") == "train")
    model = M.fit_approval_model(train)
    metrics = M.class_one_metrics(M.score(model, parts.where(F.col("part") == "test")))
    return metrics.select(F.col("rows").alias("holdout_rows"), "precision", "recall", "f1",
                          "accuracy")


def _scorable(requests: DataFrame) -> DataFrame:
    present = F.lit(True)
    for c in M.FEATURES:
        present = present & F.col(c).isNotNull()
    return requests.withColumn("_scorable", present)


def batch_decide_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole request file with the published model, one decision per row.

    Rows with a null number get no decision and go to a quarantine folder.
    """
    model = published_model(spark, data_dir)
    run = new_run_dir(spark, "batch-decide")
    rows = _scorable(inputs.requests(spark, data_dir))
    rows.where(~F.col("_scorable")).drop("_scorable").write.parquet(f"{run}/quarantine")
    scorable = rows.where(F.col("_scorable")).select(
        "uuid", *[F.col(c).cast("double").alias(c) for c in M.FEATURES])
    return M.score(model, scorable).select("uuid", F.col("prediction").cast("int").alias("decision"))


def model_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the published model and the affordability rule agree on the request file."""
    model = published_model(spark, data_dir)
    rows = _scorable(inputs.requests(spark, data_dir)).where(F.col("_scorable"))
    labelled = rows.select(*[F.col(c).cast("double").alias(c) for c in M.FEATURES],
                           affordability_label().alias("rule"))
    both = M.score(model, labelled).select(F.col("prediction").cast("int").alias("model"), "rule") \
        .where(F.col("rule").isNotNull())
    return both.agg(
        F.count(F.lit(1)).alias("compared_rows"),
        F.count_if(F.col("model") == F.col("rule")).cast("bigint").alias("agree_rows"),
        F.count_if(F.col("model") == 1).cast("bigint").alias("model_approvals"),
        F.count_if(F.col("rule") == 1).cast("bigint").alias("rule_approvals"),
    ).select("compared_rows", "agree_rows",
             F.try_divide("agree_rows", "compared_rows").alias("agreement"),
             "model_approvals", "rule_approvals")


def score_messages_sql(spark: SparkSession, data_dir: str, coefficients: M.Coefficients | None = None) -> DataFrame:
    """Score every request message from SQL with ``coefficients``, by default the published model's."""
    c = coefficients or M.coefficients(published_model(spark, data_dir))
    fn = register_score_function(spark, c.weights, c.intercept)
    view = f"request_messages_{uuid.uuid4().hex[:12]}"
    inputs.request_messages(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT `partition`, `offset`, {fn}(CAST(value AS STRING)) AS decision "
                     f"FROM {view}")


def synthesize_applications(spark: SparkSession, data_dir: str, n: int = 1_000_000,
                            seed: int = 5, labelled: bool = True) -> DataFrame:
    """Stand-in applications from the history's domains, written as CSV.

    The request file is always written, the history file only if the rows are ``labelled``.
    """
    run = new_run_dir(spark, "synthesize")
    synthesize(spark, inputs.history(spark, data_dir), n, seed, labelled).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    if labelled:
        write_csv(rows, f"{run}/history_csv")
    write_csv(rows.drop("target"), f"{run}/requests_csv")
    return rows
