"""Business rules as column expressions: the affordability label and result codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditflow.schemas import RESULT_APPROVED, RESULT_DECLINED

# Share of the salary a monthly instalment may take for an approval.
AFFORDABILITY_THRESHOLD = 0.3

# A plain decimal number equal to 1: optional sign, digits, optional fraction; no exponent.
ONE_PATTERN = r"^[+]?0*1(\.0*)?$"
# White space trimmed around payload fields and decision texts.
WHITESPACE = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instalment_ratio(salary: Column | str = "salary", loan_amount: Column | str = "loan_amount",
                     period: Column | str = "period") -> Column:
    """(loan_amount / period) / salary in double precision; null on a null or zero divisor."""
    s, a, p = (_col(x).cast("double") for x in (salary, loan_amount, period))
    return F.try_divide(F.try_divide(a, p), s)


def affordability_label(salary: Column | str = "salary", loan_amount: Column | str = "loan_amount",
                        period: Column | str = "period",
                        threshold: float = AFFORDABILITY_THRESHOLD) -> Column:
    """1 when the monthly instalment is strictly under ``threshold`` of the salary, else 0.

    No interest term. Null when a number is null or the salary or period is 0.
    """
    return (instalment_ratio(salary, loan_amount, period) < F.lit(threshold)).cast("int")


def trim_whitespace(c: Column | str) -> Column:
    """``c`` without leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE}+|{WHITESPACE}+$", "")


def decision_result(target: Column | str = "target") -> Column:
    """'POS' when the decision text is a decimal number equal to 1, else 'NEG'.

    Surrounding white space is ignored, so '1', ' 1', '1.0' and '01' approve;
    '0', empty text, other text and null decline.
    """
    is_one = trim_whitespace(target).rlike(ONE_PATTERN)
    return F.when(F.coalesce(is_one, F.lit(False)), F.lit(RESULT_APPROVED)) \
        .otherwise(F.lit(RESULT_DECLINED))
