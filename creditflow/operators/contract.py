"""The fact table's declared contract, checked by Spark jobs.

Parquet tables accept NOT NULL, length and key declarations without enforcing
them, so loads check rows themselves. Every check is one pass: all rule
counts come from a single aggregate, turned into one row per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.schemas import FACT, MAX_RES_LENGTH, MAX_TEXT_LENGTH

TEXT_COLUMNS = ("region", "job_title")
NUMBER_COLUMNS = ("salary", "loan_amount", "period")


def _finite(c: str) -> Column:
    value = F.col(c).cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    # The fact stores the period as an integer; a larger one has no finite value there.
    return finite & (F.abs(value) < F.lit(2.0 ** 31 - 0.5)) if c == "period" else finite


def candidate_rules() -> dict[str, Column]:
    """Rules a merge candidate must pass, as 'violated' conditions by rule name."""
    rules: dict[str, Column] = {}
    for c in TEXT_COLUMNS + NUMBER_COLUMNS:
        rules[f"not_null_{c}"] = F.col(c).isNull()
    for c in NUMBER_COLUMNS:
        rules[f"finite_{c}"] = F.col(c).isNotNull() & ~_finite(c)
    for c in TEXT_COLUMNS:
        rules[f"max_length_{c}"] = F.char_length(F.col(c)) > F.lit(MAX_TEXT_LENGTH)
    return rules


def candidate_problem() -> Column:
    """Null for a candidate that meets the contract, else the first broken rule."""
    problem = None
    for name, violated in candidate_rules().items():
        problem = (F.when(violated, F.lit(name)) if problem is None
                   else problem.when(violated, F.lit(name)))
    return problem


def _rule_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.coalesce(v, F.lit(False))).cast("bigint").alias(k)
                      for k, v in rules.items()])
    return counts.unpivot([], list(rules), "rule", "violations")


def check_candidates(candidates: DataFrame) -> DataFrame:
    """``(rule, violations)`` for every candidate rule, zero counts included."""
    return _rule_rows(candidates, candidate_rules())


def check_fact(fact: DataFrame) -> DataFrame:
    """``(rule, violations)`` for the fact contract, zero counts included.

    not_null_<column> for all nine columns, max_length_<text> in characters
    (white space counts) and unique_uuid, the ids stored on more than one row.
    """
    rules = {f"not_null_{f.name}": F.col(f.name).isNull() for f in FACT.fields}
    for c in TEXT_COLUMNS:
        rules[f"max_length_{c}"] = F.char_length(F.col(c)) > F.lit(MAX_TEXT_LENGTH)
    rules["max_length_res"] = F.char_length(F.col("res")) > F.lit(MAX_RES_LENGTH)
    per_row = _rule_rows(fact, rules)
    repeated = (fact.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.count_if(F.col("n") > 1).cast("bigint").alias("violations"))
                .select(F.lit("unique_uuid").alias("rule"), "violations"))
    return per_row.unionByName(repeated)
