"""Text pieces shared by the DuckDB expected-result queries beside the jobs."""

from __future__ import annotations

# White space trimmed around numbers and decision texts (space, tab, line breaks).
WHITESPACE = r"[ \t\n\x0B\f\r]"
# A finite-looking decimal number, with an optional exponent.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# A plain decimal number equal to 1, no exponent.
ONE = r"[+]?0*1(\.0*)?"


def trim_sql(expr: str) -> str:
    """DuckDB: ``expr`` without surrounding white space."""
    return f"regexp_replace({expr}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def number_sql(expr: str) -> str:
    """DuckDB: ``expr`` as a double when it is a finite decimal number, else NULL."""
    t = trim_sql(expr)
    return (f"CASE WHEN regexp_full_match({t}, '{NUMBER}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def result_code_sql(expr: str) -> str:
    """DuckDB: 'POS' when ``expr`` is a decimal number equal to 1, else 'NEG'."""
    t = trim_sql(expr)
    return f"CASE WHEN regexp_full_match({t}, '{ONE}') THEN 'POS' ELSE 'NEG' END"
