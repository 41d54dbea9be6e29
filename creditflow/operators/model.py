"""The approval model: binary logistic regression on three unscaled numbers.

Features are salary, loan amount and period, in that order; region and job
title are not used. The penalty mirrors a C = 1 L2 fit: MLlib minimises the
mean loss plus ``regParam / 2 * |w|^2``, so ``regParam = 1 / n`` for n
training rows; the intercept is not penalised. Everything runs on MLlib,
distributed; only metrics and four coefficients reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.sources.versions import VersionedFolder

FEATURES = ("salary", "loan_amount", "period")
LABEL = "label"
MIN_MEAN_F1 = 0.94


def usable_history(history: DataFrame) -> DataFrame:
    """History rows with every feature and the target present, as doubles."""
    present = F.col("target").isNotNull()
    for c in FEATURES:
        present = present & F.col(c).isNotNull()
    return history.where(present).select(
        "uuid", *[F.col(c).cast("double").alias(c) for c in FEATURES],
        F.col("target").cast("double").alias(LABEL))


def assemble_features(history: DataFrame) -> DataFrame:
    """``uuid, features array<double>, label``: the model's input rows."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features_vector")
    assembled = assembler.transform(usable_history(history))
    return assembled.select("uuid", vector_to_array("features_vector").alias("features"), LABEL)


def approval_pipeline(train_rows: int, max_iter: int = 200) -> Pipeline:
    """Feature assembly plus logistic regression with an L2 weight of 1 / ``train_rows``."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=max_iter,
                            regParam=1.0 / max(train_rows, 1), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, family="binomial")
    return Pipeline(stages=[assembler, lr])


def fit_approval_model(train: DataFrame, train_rows: int | None = None) -> PipelineModel:
    """Fit the approval pipeline on usable rows (numbers as doubles, ``label``)."""
    n = train.count() if train_rows is None else train_rows
    return approval_pipeline(n).fit(train)


@dataclass
class Coefficients:
    salary: float
    loan_amount: float
    period: float
    intercept: float

    @property
    def weights(self) -> tuple[float, float, float]:
        return (self.salary, self.loan_amount, self.period)


def coefficients(model: PipelineModel) -> Coefficients:
    lr = model.stages[-1]
    w = lr.coefficients.toArray()
    return Coefficients(float(w[0]), float(w[1]), float(w[2]), float(lr.intercept))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``prediction`` (0.0 or 1.0); the numbers must be non-null doubles."""
    return model.transform(rows).drop("features", "rawPrediction", "probability")


def class_one_metrics(scored: DataFrame, label: str = LABEL,
                      prediction: str = "prediction") -> DataFrame:
    """One row: rows, tp, fp, fn, tn, precision, recall, f1 and accuracy for class 1.

    Precision, recall and F1 are NaN when a class-1 denominator is zero.
    """
    p = F.col(prediction) == 1.0
    y = F.col(label) == 1.0
    counts = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"), F.count_if(~p & ~y).alias("tn"))
    nan = F.lit(float("nan"))

    def ratio(num, den):
        return F.when(den > 0, num.cast("double") / den).otherwise(nan)

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "rows", "tp", "fp", "fn", "tn",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        F.when((tp + fp > 0) & (tp + fn > 0),
               (2 * tp).cast("double") / (2 * tp + fp + fn)).otherwise(nan).alias("f1"),
        ratio(tp + tn, F.col("rows")).alias("accuracy"))


def f1_by_threshold(model: PipelineModel, rows: DataFrame) -> list[dict]:
    """For every whole percent from 1 to 99 what ``model`` would get right if it approved above it.

    One pass counts the rows by the highest percent that their probability exceeds; all
    thresholds follow from these counts. ``chosen`` marks the greatest F1, then the percent
    nearest 50, then the smaller one.
    """
    p = vector_to_array("probability")[1]
    near = F.ceil(p * 100)  # off by one at most where the product is rounded
    exceeds = F.when(p > near / 100, near).when(p > (near - 1) / 100, near - 1).otherwise(near - 2)
    counted = (model.transform(rows).groupBy(exceeds.cast("int").alias("percent"), (F.col(LABEL) == 1.0).alias("approved"))
               .count().collect())  # at most 202 rows
    wanted = sum(r["count"] for r in counted if r["approved"])
    report = []
    for percent in range(1, 100):
        right, wrong = (sum(r["count"] for r in counted if r["percent"] >= percent and r["approved"] == approved)
                        for approved in (True, False))
        total = right + wrong + wanted
        report.append({"percent": percent, "true_approvals": right, "false_approvals": wrong,
                       "missed_approvals": wanted - right, "f1": 2 * right / total if total else 0.0, "chosen": False})
    max(report, key=lambda r: (r["f1"], -abs(r["percent"] - 50), -r["percent"]))["chosen"] = True
    return report


def with_best_threshold(model: PipelineModel, report: list[dict]) -> PipelineModel:
    """``model``, deciding by the chosen threshold of ``report`` from now on, also after it is saved and loaded."""
    model.stages[-1].setThreshold(next(r["percent"] for r in report if r["chosen"]) / 100)
    return model


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores.

    Every solver iteration is a full pass over the training rows, so a small
    input stored in a file or two would otherwise keep all but a core or two
    idle. Inputs that already have enough partitions are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def _fold_result(rows: DataFrame, k: int) -> dict:
    model = fit_approval_model(rows.where(F.col("fold") != k))
    m = class_one_metrics(score(model, rows.where(F.col("fold") == k))).first()
    return {"fold": k, "test_rows": int(m["rows"]), "f1": float(m["f1"])}


def cross_validate(rows: DataFrame, folds: int = 5, parallelism: int | None = None) -> list[dict]:
    """Per fold: its test rows and the class-1 F1 of a model fit on the other folds.

    ``rows`` are usable rows with a ``fold`` column in 1 .. ``folds``. Up to
    ``parallelism`` fits (default: all folds) run as concurrent Spark jobs,
    each distributed over the cluster, as MLlib's CrossValidator does.
    """
    with ThreadPoolExecutor(max_workers=parallelism or folds) as pool:
        results = list(pool.map(lambda k: _fold_result(rows, k), range(1, folds + 1)))
    return sorted(results, key=lambda r: r["fold"])


def passes_gate(mean_f1: float, min_f1: float = MIN_MEAN_F1) -> bool:
    """True when the mean F1 reaches ``min_f1``; NaN never passes."""
    return not math.isnan(mean_f1) and mean_f1 >= min_f1


def publish(model: PipelineModel, path: str) -> str:
    """Save ``model`` as the newest version under ``path``; earlier versions stay."""
    versions = VersionedFolder(SparkSession.getActiveSession(), path)
    folder = versions.new_version()
    model.write().save(folder)
    return versions.commit(folder)


def load_published(path: str) -> PipelineModel | None:
    """The newest model published under ``path``, or None when there is none."""
    current = VersionedFolder(SparkSession.getActiveSession(), path).current()
    return None if current is None else PipelineModel.load(current)
