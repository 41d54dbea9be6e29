"""Seeded draws, the date shift and synthetic applications."""

import re

from pyspark.sql import functions as F

from creditflow.functions.timeshift import shift_back
from creditflow.operators.sampling import sample_rows, split_parts
from creditflow.operators.synth import synthesize
from creditflow.plans import inputs


def test_split_does_not_depend_on_partitioning(spark, sf001):
    rows = inputs.history(spark, sf001)
    a = split_parts(rows.repartition(3), seed=42).select("uuid", "part")
    b = split_parts(rows.repartition(17), seed=42).select("uuid", "part")
    assert a.exceptAll(b).count() == 0
    test_share = a.where(F.col("part") == "test").count() / a.count()
    assert abs(test_share - 0.2) < 4 * (0.2 * 0.8 / a.count()) ** 0.5


def test_sample_keeps_close_to_the_fraction(spark, sf001):
    rows = spark.range(200_000)
    kept = sample_rows(rows, 0.01, 7, row_id=("id",)).count()
    sd = (200_000 * 0.01 * 0.99) ** 0.5
    assert abs(kept - 2000) < 4 * sd


def test_shift_stays_in_range_and_averages_half(spark):
    rows = spark.range(50_000).select(
        "id", F.timestamp_seconds(F.lit(1_700_000_000)).alias("ts"))
    shifted = rows.select(((F.unix_micros("ts") - F.unix_micros(shift_back("ts", 1000, 3, "id")))
                           / 86_400_000_000).alias("days"))
    stats = shifted.agg(F.min("days"), F.max("days"), F.avg("days")).first()
    assert stats[0] >= 0 and stats[1] < 1000
    assert abs(stats[2] - 500) < 10


def test_synthesized_rows_stay_in_domain(spark, sf001):
    history = inputs.history(spark, sf001)
    rows = synthesize(spark, history, n=20_000, seed=1).cache()
    assert rows.count() == 20_000 and rows.select("uuid").distinct().count() == 20_000
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(r["uuid"]) for r in rows.limit(200).collect())
    for c in ("region", "salary", "period"):
        assert rows.join(history.select(c).distinct(), c, "left_anti").count() == 0
    again = synthesize(spark, history, n=20_000, seed=1)
    assert rows.exceptAll(again).count() == 0
    ratio = F.try_divide(F.try_divide(F.col("loan_amount"), F.col("period")), F.col("salary"))
    rule = F.coalesce(((ratio < 0.3) & (F.col("salary") > 0) & (F.col("period") > 0))
                      .cast("int"), F.lit(0))
    assert rows.where(rule != F.col("target")).count() == 0


def test_shift_job_spreads_evenly_over_the_range(spark, sf001):
    from creditflow.plans import messages

    shifted = messages.shift_created_dates(spark, sf001)
    days = (F.unix_micros("created") - F.unix_micros("shifted")) / F.lit(86_400_000_000.0)
    stats = shifted.select(days.alias("d")).agg(
        F.count("*").alias("n"), F.avg("d").alias("mean"), F.min("d").alias("lo"),
        F.max("d").alias("hi")).first()
    assert stats["lo"] >= 0 and stats["hi"] < 1000
    assert abs(stats["mean"] - 500) < 10
    deciles = shifted.select(F.floor(days / 100).alias("tenth")).groupBy("tenth").count()
    for row in deciles.collect():
        assert 0.08 <= row["count"] / stats["n"] <= 0.12


def test_folds_are_balanced_in_size_and_approval_rate(spark, sf001):
    from creditflow.operators.model import usable_history
    from creditflow.operators.sampling import assign_folds

    rows = usable_history(inputs.history(spark, sf001))
    n = rows.count()
    rate = rows.agg(F.avg("label")).first()[0]
    folds = assign_folds(rows, 5, 42).groupBy("fold").agg(
        F.count("*").alias("n"), F.avg("label").alias("rate")).collect()
    assert sorted(r["fold"] for r in folds) == [1, 2, 3, 4, 5]
    for r in folds:
        assert abs(r["n"] - n / 5) <= 4 * (n * 0.2 * 0.8) ** 0.5
        assert abs(r["rate"] - rate) <= 4 * (rate * (1 - rate) / r["n"]) ** 0.5


def test_published_sample_encodes_request_rows(spark, sf001):
    from creditflow.operators.messages import encode_requests
    from creditflow.plans import messages

    sent = messages.publish_request_sample(spark, sf001, fraction=0.05, seed=3)
    n = inputs.requests(spark, sf001).count()
    sd = (n * 0.05 * 0.95) ** 0.5
    assert abs(sent.count() - n * 0.05) <= 4 * sd
    encoded = encode_requests(inputs.requests(spark, sf001))
    assert sent.exceptAll(encoded).count() == 0
