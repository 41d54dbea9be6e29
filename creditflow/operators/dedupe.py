"""One row per key, chosen by a fixed order.

The choice is an aggregate, ``min(struct(order..., row...))`` grouped by the
key, not a window: Spark aggregates it partially inside each map task before
the shuffle, so a key that holds a third of all rows still sends one row per
task, and no task ever sorts one key's whole group. Struct comparison is
field by field, ascending, nulls first, text by code point (UTF-8 byte order)
and NaN above every number, which is exactly the tie-break the loads need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.schemas import LANDING_VALUES


def pick_per_key(df: DataFrame, key: str, order: tuple[str, ...], newest: str | None = None,
                 extra_aggs: list[Column] | None = None) -> DataFrame:
    """For each ``key``, the row smallest by ``order`` then by its remaining columns.

    Columns compare ascending with nulls first. With ``newest``, the row with the
    greatest time in that column comes before all that; a null time comes first. Every
    column goes through the shuffle once: the time as its negated microseconds, from
    which it is read back. ``extra_aggs`` are further aggregates over each key's rows,
    added as columns.
    """
    first = [(-F.unix_micros(newest)).alias(newest)] if newest else []
    rest = [c for c in df.columns if c not in (key, newest, *order)]
    grouped = df.groupBy(key).agg(F.min(F.struct(*first, *order, *rest)).alias("_best"), *(extra_aggs or []))

    def value(column: str) -> Column:
        if column == key:
            return F.col(key)
        best = F.col(f"_best.{column}")
        return (F.timestamp_micros(-best) if column == newest else best).alias(column)

    return grouped.select(*map(value, [key, *[c for c in df.columns if c != key]]),
                          *[c for c in grouped.columns if c not in (key, "_best")])


def latest_per_key(df: DataFrame, key: str = "uuid", newest: str = "created",
                   tie_break: tuple[str, ...] = LANDING_VALUES,
                   extra_aggs: list[Column] | None = None) -> DataFrame:
    """Each key's row with the greatest ``newest``; ties to the smallest ``tie_break``."""
    return pick_per_key(df, key, tie_break, newest, extra_aggs)


def first_loaded_per_key(df: DataFrame, key: str = "uuid", loaded: str = "load_dt",
                         tie_break: tuple[str, ...] = ("created", "region", "job_title", "salary",
                                                       "loan_amount", "period", "res")) -> DataFrame:
    """Each key's row with the earliest ``loaded`` time; ties to the smallest ``tie_break``."""
    return pick_per_key(df, key, (loaded, *tie_break))
