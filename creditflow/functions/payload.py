"""The request message payload: five comma-joined fields, no quoting.

A payload reads ``region,job_title,salary,loan_amount,period``. It is not real
CSV: a comma inside a text field is written as is and shifts the fields after
it, and one null field makes the whole payload null. Every step here is a
native Spark expression, so encoding and decoding stay inside generated code
in batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SEPARATOR = ","
MIN_FIELDS = 5

# A decimal number: optional sign, digits, optional fraction or exponent.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# White space allowed around a number field.
_WS = r"[ \t\n\x0B\f\r]*"
# A decodable payload as one pattern: two text fields, three numbers, then
# anything after a further comma. Splitting on every comma lines up with it,
# because neither a number nor the white space around it holds a comma.
PAYLOAD_PATTERN = (f"(?s)^[^,]*,[^,]*,{_WS}{NUMBER}{_WS},{_WS}{NUMBER}{_WS},"
                   f"{_WS}{NUMBER}{_WS}(,.*)?$")

# Reasons a request payload cannot be decoded, in the order they are tested.
REASON_NULL_VALUE = "null_value"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_NUMBER = "bad_number"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_payload(region: Column | str = "region", job_title: Column | str = "job_title",
                   salary: Column | str = "salary", loan_amount: Column | str = "loan_amount",
                   period: Column | str = "period") -> Column:
    """The payload text; null when any field is null, fields never skipped.

    Integers print as plain decimal digits; text fields go out unchanged.
    """
    parts = [_col(region), _col(job_title)] + [_col(c).cast("string")
                                               for c in (salary, loan_amount, period)]
    joined = [parts[0]]
    for part in parts[1:]:
        joined += [F.lit(SEPARATOR), part]
    return F.concat(*joined)


def split_payload(text: Column | str) -> Column:
    """All comma-separated fields of the payload text, empty ones included."""
    return F.split(_col(text), SEPARATOR, -1)


def field(parts: Column, position: int) -> Column:
    """Field ``position`` (zero-based) of split parts; null past the end."""
    return F.get(parts, position)


def well_formed(value_text: Column) -> Column:
    """True when the payload has five fields and fields three to five are numbers."""
    return F.coalesce(value_text.rlike(PAYLOAD_PATTERN), F.lit(False))


def number_field(parts: Column, position: int, is_well_formed: Column) -> Column:
    """Field ``position`` of a well-formed payload as a double.

    The cast skips the white space around the number. Overflow to infinity
    (e.g. ``1e999``) gives null like any other non-finite number.
    """
    number = F.when(is_well_formed, field(parts, position).try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def is_valid(value_text: Column) -> Column:
    """True exactly for a decodable payload: one pattern test and three casts."""
    parts = split_payload(value_text)
    finite = well_formed(value_text)
    for i in (2, 3, 4):
        finite = finite & F.coalesce(
            F.abs(field(parts, i).try_cast("double")) < F.lit(float("inf")), F.lit(False))
    return finite


def payload_problem(value_text: Column, parts: Column, numbers: list[Column]) -> Column:
    """The first reason the payload is undecodable, or null when it is valid."""
    bad_number = F.lit(False)
    for number in numbers:
        bad_number = bad_number | number.isNull()
    return (F.when(value_text.isNull(), F.lit(REASON_NULL_VALUE))
            .when(F.size(parts) < MIN_FIELDS, F.lit(REASON_TOO_FEW_FIELDS))
            .when(bad_number, F.lit(REASON_BAD_NUMBER)))


def register_payload_field_function(spark: SparkSession, name: str = "payload_field") -> str:
    """Register ``name(s STRING, i INT) -> STRING`` for SQL, batch and streaming.

    It returns field ``i`` (zero-based) of ``s`` split on every comma,
    unchanged, or null when ``s`` is null or has fewer than ``i + 1`` fields.
    The body is a SQL expression, so it runs without a Python worker.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, i INT) RETURNS STRING "
        f"RETURN get(split(s, '{SEPARATOR}', -1), i)")
    return name


def register_score_function(spark: SparkSession, weights: tuple[float, float, float],
                            intercept: float, name: str = "score_payload") -> str:
    """Register ``name(payload STRING) -> INT`` scoring a raw payload linearly.

    The result is 1 when ``w . (salary, loan_amount, period) + intercept`` is
    strictly above 0, 0 otherwise, and null for a payload that is not a valid
    application (so a NaN or infinite number is never approved).
    """
    w_salary, w_amount, w_period = (repr(float(w)) for w in weights)
    pattern = PAYLOAD_PATTERN.replace("\\", "\\\\")

    def num(i: int) -> str:
        return f"try_cast(get(split(payload, '{SEPARATOR}', -1), {i}) AS DOUBLE)"

    finite = " AND ".join(f"abs({num(i)}) < double('inf')" for i in (2, 3, 4))
    score = (f"{w_salary}D * {num(2)} + {w_amount}D * {num(3)} + {w_period}D * {num(4)}"
             f" + {float(intercept)!r}D")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(payload STRING) RETURNS INT RETURN "
        f"CASE WHEN payload RLIKE '{pattern}' AND {finite} "
        f"THEN CASE WHEN {score} > 0 THEN 1 ELSE 0 END END")
    return name
