"""Applications to topic messages and back.

These work unchanged on batch and streaming DataFrames: they are projections
and filters made of native expressions, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions import payload as P


def encode_requests(applications: DataFrame) -> DataFrame:
    """One request message per application: ``key`` = id bytes, ``value`` = payload bytes."""
    return applications.select(
        F.col("uuid").cast("binary").alias("key"),
        P.encode_payload().cast("binary").alias("value"),
    )


def parse_requests(messages: DataFrame) -> DataFrame:
    """Request messages with their payload parsed and a ``problem`` column.

    ``problem`` is null for a decodable payload and otherwise names the first
    reason it is not (see :mod:`creditflow.functions.payload`). Envelope
    columns are kept as they are.
    """
    text = F.col("value").cast("string")
    parsed = messages.withColumn("_payload", text) \
        .withColumn("_parts", P.split_payload(F.col("_payload"))) \
        .withColumn("_well_formed", P.well_formed(F.col("_payload")))
    numbers = [P.number_field(F.col("_parts"), i, F.col("_well_formed")) for i in (2, 3, 4)]
    return parsed.select(
        "*",
        P.field(F.col("_parts"), 0).alias("region"),
        P.field(F.col("_parts"), 1).alias("job_title"),
        numbers[0].alias("salary"),
        numbers[1].alias("loan_amount"),
        numbers[2].alias("period"),
        P.payload_problem(F.col("_payload"), F.col("_parts"), numbers).alias("problem"),
    )


def valid_request_fields(messages: DataFrame) -> DataFrame:
    """Decodable request messages with their five payload fields typed.

    The filter is one pattern test and three casts per message; the fields
    are then taken from the payload without further checks.
    """
    text = F.col("value").cast("string")
    parts = P.split_payload(text)
    return messages.where(P.is_valid(text)).select(
        "*",
        P.field(parts, 0).alias("region"),
        P.field(parts, 1).alias("job_title"),
        *[P.field(parts, i).try_cast("double").alias(name)
          for i, name in ((2, "salary"), (3, "loan_amount"), (4, "period"))])


def decode_requests(messages: DataFrame) -> DataFrame:
    """Valid request messages as typed applications.

    ``uuid`` is the key as UTF-8 text, ``created`` the message time; region and
    job title are the first two fields exactly as sent; the numbers are
    doubles. Messages that fail to decode are left out; see
    :func:`quarantine_requests`.
    """
    return valid_request_fields(messages).select(
        "partition", "offset", F.col("key").cast("string").alias("uuid"),
        F.col("timestamp").alias("created"),
        "region", "job_title", "salary", "loan_amount", "period")


def quarantine_requests(messages: DataFrame) -> DataFrame:
    """Request messages whose payload cannot be decoded, with the reason."""
    invalid = messages.where(~P.is_valid(F.col("value").cast("string")))
    return (parse_requests(invalid)
            .select("partition", "offset", "key",
                    F.col("_payload").alias("payload"),
                    F.col("problem").alias("reason")))


def decode_decisions(messages: DataFrame) -> DataFrame:
    """Decision messages as ``(partition, offset, uuid, target)`` text; the time is dropped."""
    return messages.select("partition", "offset",
                           F.col("key").cast("string").alias("uuid"),
                           F.col("value").cast("string").alias("target"))


def encode_decisions(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Decision messages: the request key unchanged, the predicted class as '0' or '1'."""
    return scored.select("key", F.col(prediction).cast("int").cast("string")
                         .cast("binary").alias("value"))
