"""Small loads find the ids a fact holds without reading them all."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditflow import schemas
from creditflow.operators.warehouse import Warehouse
from creditflow.session import new_run_dir
from creditflow.sources.id_lookup import IdLookup


def _ids(spark, first, last):
    return spark.range(first, last).select(F.col("id").cast("string").alias("uuid"), F.lit(1).alias("other"))


def test_a_small_load_reads_its_own_buckets_and_new_files(spark, monkeypatch):
    run = new_run_dir(spark, "test-lookup")
    table, wanted = f"{run}/table", _ids(spark, 5, 7).union(_ids(spark, 5000, 5001))
    lookup = IdLookup(spark, f"{run}/lookup", "uuid", buckets=64, new_files=3)

    def found():
        near = lookup.near(table, wanted)
        return near.count(), sorted(r["uuid"] for r in near.join(wanted, "uuid", "left_semi").collect())

    _ids(spark, 0, 2000).repartition(2).write.parquet(table)
    assert found() == (2000, ["5", "6"])  # few files: no copy yet
    assert lookup.copies.current() is None

    _ids(spark, 2000, 4000).repartition(3).write.mode("append").parquet(table)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):  # dies before the copy is complete
        patch.setattr(lookup.copies, "commit", _stop)
        found()
    read, known = found()
    assert known == ["5", "6"] and read < 400  # three of 64 buckets
    copy = lookup.copies.current()

    _ids(spark, 5000, 5010).coalesce(1).write.mode("append").parquet(table)
    assert found() == (read + 10, ["5", "5000", "6"]) and lookup.copies.current() == copy
    # Another number of buckets can't use the copy.
    assert IdLookup(spark, f"{run}/lookup", "uuid", buckets=8, new_files=99).near(table, wanted).count() == 4010

    table = f"{run}/replaced"
    _ids(spark, 6, 10).write.parquet(table)
    assert found()[1] == ["6"]


def _stop(*_):
    raise RuntimeError("stopped")


def test_merges_through_the_lookup_load_each_application_once(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-lookup-merge") + "/warehouse").create()
    wh.id_lookup = IdLookup(spark, f"{wh.root}/fact_ids", "uuid", buckets=16, new_files=2)
    for first in (0, 10, 5, 12, 0):
        # Made-up landed rows; each load repeats ids of earlier ones.
        rows = [(str(i), dt.datetime(2024, 1, 1), "North", "Analyst", 1.0, 2.0, 3.0, "1") for i in range(first, first + 12)]
        wh.merge(spark.createDataFrame(rows, schemas.LANDING))
    assert wh.id_lookup.copies.current() is not None
    assert sorted(int(r["uuid"]) for r in wh.fact().collect()) == list(range(24))
    wh.replace_fact(wh.fact().where("uuid < 3"))
    assert wh.merge(spark.createDataFrame(rows, schemas.LANDING)).inserted.count() == 9
