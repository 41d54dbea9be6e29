"""The nearest earlier or later row of the same key that carries a value.

A plain window over a key puts all of the key's rows into one task, and one application
may hold a third of them. So time is cut into days. Each day's rows look for the value
among themselves, and only one row per key and day is passed on to the other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_nearest(rows: DataFrame, key: str, time: str, value: str, name: str,
                 then_by: list[str] | None = None, later: bool = False) -> DataFrame:
    """``rows`` with ``name``: the last non-null ``value`` before each row, by ``time`` and ``then_by``.

    With ``later`` it is the first one after the row. Null where the key has none there.
    Keys and times must not be null.
    """
    order = [time, *(then_by or [])]
    direction = F.desc if later else F.asc
    rows = rows.withColumn("_day", F.unix_date(F.to_date(time)))

    def last_before(column: str, *keys: str, by: list[str]):
        window = Window.partitionBy(*keys).orderBy(*map(direction, by)).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(window)

    rank = F.when(F.col(value).isNotNull(), F.struct(*order))
    days = rows.groupBy(key, "_day").agg((F.min_by if later else F.max_by)(value, rank).alias("_left"))
    days = days.select(key, "_day", last_before("_left", key, by=["_day"]).alias("_from_other_days"))
    return (rows.withColumn(name, last_before(value, key, "_day", by=order))
            .join(days, [key, "_day"])
            .withColumn(name, F.coalesce(name, "_from_other_days")).drop("_day", "_from_other_days"))
