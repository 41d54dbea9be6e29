"""Landing requests whose payload cannot be decoded, with values from the request file.

A comma inside a job title makes a payload ambiguous, so its request lands in the
quarantine and gets no decision. The request file still holds the values. This job
looks the application up there by its id, decides it with the published model and
lands it. A checkpoint remembers the messages seen, so none is landed twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditflow.functions.payload import is_valid
from creditflow.operators.joins import DEFAULT_SALT_BUCKETS
from creditflow.operators.messages import quarantine_requests
from creditflow.operators.model import FEATURES, score
from creditflow.schemas import LANDING
from creditflow.streaming.sinks import parquet_sink


def _salted(messages: DataFrame, salts: int) -> DataFrame:
    return messages.withColumn("salt", F.pmod(F.xxhash64("partition", "offset"), F.lit(salts)).cast("int"))


def known_applications(applications: DataFrame) -> DataFrame:
    """The distinct rows of a request file that lack no value, with numbers as doubles and the ``key`` of their messages."""
    complete = applications
    for column in applications.columns:
        complete = complete.where(F.col(column).isNotNull())
    return complete.distinct().select(
        F.col("uuid").cast("binary").alias("key"), "uuid", "region", "job_title",
        *[F.col(c).cast("double").alias(c) for c in FEATURES])


def recover(messages: DataFrame, applications: DataFrame, model: PipelineModel,
            salts: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Landing rows for undecodable ``messages`` with a known application, one for each distinct row of its id.

    An id may be sent far more often than others, so its messages are spread over ``salts``
    tasks, and each decided application is repeated that often.
    """
    decided = score(model, known_applications(applications)).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    invalid = messages.where(F.col("key").isNotNull() & ~is_valid(F.col("value").cast("string")))
    return (_salted(invalid, salts).join(decided, ["key", "salt"])
            .withColumn("created", F.col("timestamp"))
            .withColumn("target", F.col("prediction").cast("int").cast("string"))
            .select(*LANDING.fieldNames()))


def still_quarantined(messages: DataFrame, applications: DataFrame, salts: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Undecodable ``messages`` without a known application, with the reason."""
    known = known_applications(applications).select("key").distinct().withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return _salted(quarantine_requests(messages), salts).join(known, ["key", "salt"], "left_anti").drop("salt")


def start_recovery(messages: DataFrame, applications: DataFrame, model: PipelineModel, landing_dir: str,
                   quarantine_dir: str, checkpoint_root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start landing what can be recovered of a message stream, and quarantining the rest.

    ``landing_dir`` takes rows of this job only: a folder's commit log has one writer.
    Its files have the landing schema and are merged like those of the join.
    """
    return [parquet_sink(recover(messages, applications, model), landing_dir,
                         f"{checkpoint_root}/recovered", available_now),
            parquet_sink(still_quarantined(messages, applications), quarantine_dir,
                         f"{checkpoint_root}/quarantine", available_now)]
