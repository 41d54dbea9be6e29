"""How far the values of numeric features have moved between two tables.

The bins are tenths of the earlier values. Their edges are exact: equal values are
counted first, and the counts are summed up over ranges of values, so no task needs
more than one range in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 10


def value_counts(df: DataFrame, features: list[str], name: str) -> DataFrame:
    """``feature``, ``value`` and, as ``name``, the rows of ``df`` with that non-null value."""
    values = df.select([F.col(c).cast("double").alias(c) for c in features]).unpivot([], features, "feature", "value")
    return values.where("value is not null").groupBy("feature", "value").agg(F.count("*").alias(name))


def bin_edges(counts: DataFrame, n: str, staging: str) -> DataFrame:
    """Per feature the distinct ``edges``: edge i is the least value with i tenths of all at or below it.

    ``counts`` holds each value once with its number ``n`` of rows. It is written to
    ``staging`` by ranges of values, which fixes what each range holds.
    """
    (counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id())
     .write.parquet(staging))
    ranged = counts.sparkSession.read.parquet(staging)
    of_feature = Window.partitionBy("feature")
    ranges = (ranged.groupBy("feature", "range").agg(F.sum(n).alias("held"))
              .withColumn("total", F.sum("held").over(of_feature))
              .withColumn("before", F.sum("held").over(of_feature.orderBy("range")) - F.col("held")))
    within = Window.partitionBy("feature", "range").orderBy("value")
    summed = (ranged.withColumn("up_to", F.sum(n).over(within)).join(ranges, ["feature", "range"])
              .withColumn("up_to", F.col("up_to") + F.col("before")))
    edges = [F.min(F.when(F.col("up_to") * BINS >= F.col("total") * i, F.col("value"))) for i in range(1, BINS)]
    return summed.groupBy("feature").agg(F.array_distinct(F.array(*edges)).alias("edges"))


def stability_index(before: DataFrame, after: DataFrame, features: list[str], staging: str) -> DataFrame:
    """Per feature its non-null values in both tables and their population stability index ``psi``.

    Every bin counts one value more than it holds, so empty bins and tables have a
    defined result. Equal tables give 0.
    """
    old, new = value_counts(before, features, "old"), value_counts(after, features, "new")
    edges = (before.sparkSession.createDataFrame([(f,) for f in features], "feature string")
             .join(bin_edges(old, "old", staging), "feature", "left")
             .withColumn("edges", F.coalesce("edges", F.array().cast("array<double>"))))
    both = old.withColumn("new", F.lit(0)).unionByName(new.withColumn("old", F.lit(0)))
    held = (both.join(F.broadcast(edges), "feature")
            .groupBy("feature", F.size(F.filter("edges", lambda edge: edge < F.col("value"))).alias("bin"))
            .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    bins = (edges.select("feature", F.explode(F.sequence(F.lit(0), F.size("edges"))).alias("bin"))
            .join(held, ["feature", "bin"], "left").fillna(0, ["old", "new"]))
    of_feature = Window.partitionBy("feature")

    def share(n: str) -> F.Column:
        return (F.col(n) + 1) / (F.sum(n).over(of_feature) + F.count("*").over(of_feature))

    shares = bins.withColumn("was", share("old")).withColumn("is", share("new"))
    return shares.groupBy("feature").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
                                         F.sum((F.col("is") - F.col("was")) * F.log(F.col("is") / F.col("was"))).alias("psi"))
