"""Contiguous shards of nearly equal byte size from global prefix sums.

Documents stay in stored order. Each input partition is summed up on its own;
the running sum over the partition totals (one row per partition) tells where
every partition starts in the whole corpus. A document belongs to the shard in
which its middle byte falls when the corpus is cut at equal targets, so a shard
misses its target by at most about half a document at each end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.staging import prepare, staged


def assign_shards(docs: DataFrame, size: Column, n_shards: int, columns: list[Column]) -> DataFrame:
    """``columns`` of every row with ``size``, its ``shard`` and gapless ``slot`` there.

    ``size`` must be positive. Equal rows, null ids and rows of any size are
    placed like all others. No row is sent to another partition than the one that
    numbers its own input partition; an empty table gives an empty result.
    """
    prepare(docs)
    # The position is stored before use: a recomputed partition can't change it.
    position = F.monotonically_increasing_id()
    rows = docs.select(F.struct(*columns).alias("given"), size.cast("long").alias("size"),
                       position.alias("position"))
    rows = staged(rows.withColumn("part", F.shiftright("position", 33)), "sized")

    parts = rows.groupBy("part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    starts = parts.select(
        "part",
        F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_size").over(everything).alias("total"))

    inside = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.select("*", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("start"),
                          F.coalesce(F.count("*").over(inside), F.lit(0)).alias("row"))
              .join(F.broadcast(starts), "part")  # a row per input partition
              .withColumn("middle", F.col("bytes_before") + F.col("start") + F.expr("size div 2"))
              .withColumn("shard", F.expr(f"middle * {int(n_shards)} div total").cast("int"))
              .withColumn("row", F.col("rows_before") + F.col("row")))
    placed = staged(placed.select("given", "size", "shard", "row"), "sharded")
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (placed.join(F.broadcast(first), "shard")  # a row per shard
            .select("given.*", "size", "shard", (F.col("row") - F.col("first_row")).alias("slot")))
