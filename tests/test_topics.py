"""The Parquet-folder topic transport."""

from pyspark.sql import functions as F

from creditflow.session import new_run_dir
from creditflow.sources.topics import FileTopic


def test_appends_keep_keys_in_one_partition_and_offsets_rising(spark):
    topic = FileTopic(spark, new_run_dir(spark, "test-topic") + "/topic", "loan-requests",
                      partitions=4)
    # Made-up messages: three appends, keys repeating across them.
    batches = [[(f"k{i % 7}".encode(), f"v{n}-{i}".encode()) for i in range(50)]
               for n in range(3)]
    for rows in batches:
        topic.append(spark.createDataFrame(rows, "key binary, value binary"))
    stored = topic.read()
    assert stored.count() == 150
    assert stored.select("topic").distinct().collect()[0][0] == "loan-requests"
    assert stored.groupBy("key").agg(F.countDistinct("partition").alias("p")) \
        .where(F.col("p") > 1).count() == 0
    offsets = [r["offset"] for r in stored.select("offset").collect()]
    assert len(set(offsets)) == 150
    first_append_max = stored.where(F.col("value").cast("string").startswith("v0-")) \
        .agg(F.max("offset")).first()[0]
    later_min = stored.where(~F.col("value").cast("string").startswith("v0-")) \
        .agg(F.min("offset")).first()[0]
    assert later_min > first_append_max
