"""Dense row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here each task's rows are counted (one small row per partition), the counts
become starting offsets, and each row adds its position inside its partition,
taken from ``monotonically_increasing_id`` (partition id in the upper bits,
position in the lower 33). The only shuffle is of the per-partition counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """``df`` plus ``name``: distinct indexes 0 .. n-1 in partition order."""
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_mid"), _POSITION_BITS))
    starts = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.sum("_n").over(Window.orderBy("_pid")
                                                     .rowsBetween(Window.unboundedPreceding, -1)))
              .select("_pid", F.coalesce(F.col("_start"), F.lit(0)).alias("_start")))
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (tagged.join(F.broadcast(starts), "_pid")
            .withColumn(name, F.col("_start") + position)
            .drop("_mid", "_pid", "_start"))
