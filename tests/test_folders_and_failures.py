"""Tables stored as folders, unreadable files, and loads that fail half-way."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from creditflow import schemas
from creditflow.operators.warehouse import Warehouse
from creditflow.plans import messages, streams
from creditflow.session import new_run_dir

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folders(spark, sf0001):
    """The small tables again, each as a folder of several files."""
    root = new_run_dir(spark, "test-folders")
    for name in ("request_messages", "decision_messages", "landing_rows", "application_fact", "loan_requests"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    messages.read_request_topic, messages.landing_external_table, messages.shift_created_dates,
    messages.publish_request_sample, streams.join_decisions_to_landing
    ])
def test_a_folder_gives_the_rows_of_a_single_file(spark, sf0001, folders, job):
    def rows(data_dir):
        found = job(spark, data_dir)
        return sorted(map(str, found.drop("load_dt").collect()))

    assert rows(folders) == rows(sf0001)
    assert job is messages.publish_request_sample or rows(folders)


def _landed(uuid, period=12.0):
    return (uuid, dt.datetime(2020, 1, 1, tzinfo=UTC), "North", "Engineer", 1.0, 2.0, period, "1")


def test_an_unreadable_log_is_an_error_and_not_an_empty_fact(spark):
    root = new_run_dir(spark, "test-unreadable")
    warehouse = Warehouse(spark, root).create()
    warehouse.merge(spark.createDataFrame([_landed("a")], schemas.LANDING))
    log = next(Path(root, "fact/_versions").glob("*.parquet"))
    kept = log.read_bytes()
    log.write_bytes(b"damaged for this test")
    Path(log.parent, f".{log.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception, match="parquet|Parquet|PARQUET"):
        Warehouse(spark, root).merge(spark.createDataFrame([_landed("b")], schemas.LANDING))
    log.write_bytes(kept)
    assert [r["uuid"] for r in Warehouse(spark, root).fact().collect()] == ["a"]


def test_marts_catch_up_after_a_load_that_never_reached_them(spark):
    warehouse = Warehouse(spark, new_run_dir(spark, "test-catch-up")).create()
    warehouse.merge(spark.createDataFrame([_landed("a")], schemas.LANDING))
    warehouse.update_marts()
    batch = spark.createDataFrame([_landed("a"), _landed("b")], schemas.LANDING)
    warehouse.merge(batch)  # the run ends here
    assert warehouse.merge(batch).inserted.count() == 0  # and is repeated
    monthly, region_job = warehouse.update_marts()
    assert monthly.agg(F.sum("cnt")).first()[0] == region_job.agg(F.sum("cnt")).first()[0] == 2


def test_marts_hold_loads_of_any_time(spark):
    warehouse = Warehouse(spark, new_run_dir(spark, "test-falling-times")).create()
    for day, uuid in ((3, "a"), (1, "b"), (2, "c"), (2, "d")):  # two loads even share their time
        warehouse.merge(spark.createDataFrame([_landed(uuid)], schemas.LANDING), load_time=dt.datetime(2024, 1, day))
        found = [sorted(map(tuple, mart.collect())) for mart in warehouse.update_marts()]
    assert found == [sorted(map(tuple, mart.collect())) for mart in warehouse.refresh_marts()]
    assert sum(row[-1] for row in found[0]) == 4


def test_a_load_sees_a_fact_that_another_job_replaced(spark):
    root = new_run_dir(spark, "test-replaced")
    running = Warehouse(spark, root).create()
    running.merge(spark.createDataFrame([_landed("a")], schemas.LANDING))
    other = Warehouse(spark, root)
    other.replace_fact(other.fact())
    running.merge(spark.createDataFrame([_landed("b")], schemas.LANDING))
    assert sorted(r["uuid"] for r in Warehouse(spark, root).fact().collect()) == ["a", "b"]


def test_a_period_beyond_the_facts_integers_is_quarantined(spark):
    warehouse = Warehouse(spark, new_run_dir(spark, "test-period")).create()
    outcome = warehouse.merge(spark.createDataFrame([_landed("a", 3e9), _landed("b")], schemas.LANDING))
    assert [r["uuid"] for r in outcome.inserted.collect()] == ["b"]
    assert [r["problem"] for r in outcome.quarantined.collect()] == ["finite_period"]
