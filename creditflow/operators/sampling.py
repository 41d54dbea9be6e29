"""Seeded sampling and splitting that do not depend on partitioning.

Each row's draw is a hash of a salt, a seed and columns that identify the
row, so the same seed and rows give the same result on any cluster and in any
task layout, with no shuffle. Rows that should draw separately even when
their values repeat get a copy number first (see :func:`with_copy_number`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.randomness import bucket, uniform

# Copies of a row that are written out at once.
_PORTION = 10_000


def with_copy_number(df: DataFrame, name: str = "copy") -> DataFrame:
    """``df`` plus ``name``, which counts equal rows from 1.

    With it a row's values identify it however the table is stored. Copies are
    counted before the shuffle, so a row repeated any number of times is one entry,
    and written out again in portions.
    """
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    portions = counted.withColumn("_from", F.explode(F.expr(f"sequence(1L, _copies, {_PORTION}L)")))
    last = F.least(F.col("_copies"), F.col("_from") + F.lit(_PORTION - 1))
    return portions.select(*df.columns, F.explode(F.sequence("_from", last)).alias(name))


def sample_rows(df: DataFrame, fraction: float, seed: int,
                row_id: tuple[str, ...] | None = None, salt: str = "sample") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``row_id`` the draw is a hash of those columns (repeatable however
    the rows are partitioned); without, Spark's per-partition Bernoulli
    sampler is used, repeatable for the same input and layout.
    """
    if row_id is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(uniform(salt, seed, *row_id) < F.lit(fraction))


def split_parts(df: DataFrame, test: float = 0.2, seed: int = 42,
                row_id: tuple[str, ...] | None = None, salt: str = "split") -> DataFrame:
    """``df`` plus ``part``: 'test' with probability ``test``, else 'train'."""
    draw = uniform(salt, seed, *(row_id or df.columns))
    return df.withColumn("part", F.when(draw < F.lit(test), F.lit("test"))
                         .otherwise(F.lit("train")))


def assign_folds(df: DataFrame, folds: int = 5, seed: int = 42,
                 row_id: tuple[str, ...] | None = None, salt: str = "fold") -> DataFrame:
    """``df`` plus ``fold`` in 1 .. ``folds``, uniformly at random."""
    return df.withColumn("fold", bucket(salt, seed, folds, *(row_id or df.columns)) + F.lit(1))
