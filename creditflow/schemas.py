"""Declared schemas of every table and message the pipeline reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, DoubleType, FloatType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The request file: one application waiting for a decision.
REQUEST = _schema(
    ("uuid", StringType()), ("region", StringType()), ("job_title", StringType()),
    ("salary", LongType()), ("loan_amount", LongType()), ("period", IntegerType()),
)

# The labelled history: a request plus the past decision (1 approved, 0 declined).
HISTORY = StructType(REQUEST.fields + [StructField("target", IntegerType(), True)])

# The envelope of a topic message, as Kafka and the file transport expose it.
ENVELOPE = _schema(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
    ("partition", IntegerType()), ("offset", LongType()), ("timestamp", TimestampType()),
)

# Order of the comma-joined payload fields of a request message.
PAYLOAD_FIELDS = ("region", "job_title", "salary", "loan_amount", "period")
NUMERIC_FIELDS = ("salary", "loan_amount", "period")

# Rows a stream join lands, as stored by earlier runs (numbers as 32-bit floats).
LANDING_STORED = _schema(
    ("uuid", StringType()), ("created", TimestampType()), ("region", StringType()),
    ("job_title", StringType()), ("salary", FloatType()), ("loan_amount", FloatType()),
    ("period", FloatType()), ("target", StringType()),
)

# Rows a stream join lands, as this package writes and reads them (doubles).
LANDING = _schema(
    ("uuid", StringType()), ("created", TimestampType()), ("region", StringType()),
    ("job_title", StringType()), ("salary", DoubleType()), ("loan_amount", DoubleType()),
    ("period", DoubleType()), ("target", StringType()),
)
LANDING_VALUES = ("region", "job_title", "salary", "loan_amount", "period", "target")

# The warehouse fact: one row per application id.
FACT = _schema(
    ("uuid", StringType()), ("load_dt", TimestampType()), ("created", TimestampType()),
    ("region", StringType()), ("job_title", StringType()), ("salary", DoubleType()),
    ("loan_amount", DoubleType()), ("period", IntegerType()), ("res", StringType()),
)

# The two marts rebuilt from the fact.
MONTHLY_MART = _schema(
    ("c_year", LongType()), ("c_month", LongType()), ("res", StringType()), ("cnt", LongType()),
)
REGION_JOB_MART = _schema(
    ("region", StringType()), ("job_title", StringType()), ("res", StringType()),
    ("cnt", LongType()),
)

# Declared text limits of the fact (characters) and its result codes.
MAX_TEXT_LENGTH = 100
MAX_RES_LENGTH = 3
RESULT_APPROVED = "POS"
RESULT_DECLINED = "NEG"


def ddl(schema: StructType) -> str:
    """Column list of ``schema`` as SQL DDL, e.g. for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
