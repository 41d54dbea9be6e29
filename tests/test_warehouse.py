"""Join, deduplicate, merge and aggregate on small hand-written topics."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creditflow import schemas
from creditflow.operators.contract import check_fact
from creditflow.operators.warehouse import Warehouse
from creditflow.plans import reports
from creditflow.session import new_run_dir, work_root
from creditflow.sources.landing import read_landing_table, register_landing_table
from creditflow.sources.topics import FileTopic
from creditflow.streaming.landing_join import start_landing_join
from creditflow.streaming.sinks import await_all

UTC = dt.timezone.utc

# Made-up request and decision messages for the tests.
REQUESTS = [
    ("a", dt.datetime(2020, 1, 31, 23, 59, 59, tzinfo=UTC), "North,Engineer,100000,240000,12"),
    ("b", dt.datetime(2020, 1, 15, 10, 0, 0, tzinfo=UTC), "North,Analyst,80000,1200000,12"),
    ("b", dt.datetime(2020, 2, 1, 0, 0, 0, tzinfo=UTC), "North,Analyst,80000,1200000,12"),
    ("c", dt.datetime(2020, 2, 10, 9, 0, 0, tzinfo=UTC), "South,Engineer,150000,600000,60"),
    ("d", dt.datetime(2020, 2, 11, 9, 0, 0, tzinfo=UTC), "South,Analyst,90000,300000,24"),
]
DECISIONS = [("a", "1"), ("b", "0"), ("b", "0"), ("c", "1"), ("e", "1")]
EXISTING_C = ("c", dt.datetime(2019, 12, 2, tzinfo=UTC), dt.datetime(2019, 12, 1, tzinfo=UTC),
              "South", "Engineer", 150000.0, 600000.0, 60, "NEG")


def _envelope(spark, rows, topic, first_offset=0):
    data = [(k.encode(), v.encode(), topic, 0, first_offset + i, ts)
            for i, (k, ts, v) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.ENVELOPE)


def _decisions(spark, rows, first_offset=0):
    stamp = dt.datetime(2020, 3, 1, tzinfo=UTC)
    return _envelope(spark, [(k, stamp, v) for k, v in rows], "loan-decisions", first_offset)


@pytest.fixture()
def scenario(spark):
    run = new_run_dir(spark, "test-scenario")
    requests = FileTopic(spark, f"{run}/requests", "loan-requests")
    decisions = FileTopic(spark, f"{run}/decisions", "loan-decisions")
    _envelope(spark, REQUESTS, "loan-requests").write.parquet(requests.path)
    _decisions(spark, DECISIONS).write.parquet(decisions.path)
    wh = Warehouse(spark, f"{run}/warehouse").create()
    wh.replace_fact(spark.createDataFrame([EXISTING_C], schemas.FACT))

    def land():
        await_all(start_landing_join(requests.read_stream(), decisions.read_stream(),
                                     f"{run}/landing", f"{run}/quarantine", f"{run}/ckpt"))
        name = register_landing_table(spark, "scenario_landing", f"{run}/landing")
        return read_landing_table(spark, name)

    return spark, run, decisions, wh, land


def test_join_merge_rerun_and_marts(scenario):
    spark, run, decisions, wh, land = scenario
    landed = land()
    counts = {r["uuid"]: r["n"] for r in landed.groupBy("uuid").agg(F.count("*").alias("n"))
              .collect()}
    assert counts == {"a": 1, "b": 4, "c": 1}

    first = wh.merge(landed)
    inserted = {r["uuid"]: r for r in first.inserted.collect()}
    assert set(inserted) == {"a", "b"}
    assert inserted["b"]["created"] == dt.datetime(2020, 2, 1)
    assert inserted["a"]["res"] == "POS" and inserted["b"]["res"] == "NEG"
    assert {r["uuid"]: r["res"] for r in wh.fact().collect()}["c"] == "NEG"

    second = wh.merge(landed)
    assert second.inserted.count() == 0
    assert wh.fact().count() == 3
    summary = second.summary().first()
    assert (summary["landed_ids"], summary["already_loaded"], summary["inserted"]) == (3, 3, 0)

    monthly = {tuple(r) for r in wh.refresh_monthly_mart().collect()}
    assert monthly == {(2019, 12, "NEG", 1), (2020, 1, "POS", 1), (2020, 2, "NEG", 1)}
    region_job = {tuple(r) for r in wh.refresh_region_job_mart().collect()}
    assert region_job == {("North", "Analyst", "NEG", 1), ("North", "Engineer", "POS", 1),
                          ("South", "Engineer", "NEG", 1)}


def test_restart_keeps_join_state(scenario):
    spark, run, decisions, wh, land = scenario
    assert land().count() == 6
    _decisions(spark, [("d", "1")], first_offset=100).write.mode("append") \
        .parquet(decisions.path)
    assert land().count() == 7


def test_strict_merge_writes_nothing_on_violation(spark):
    run = new_run_dir(spark, "test-strict")
    wh = Warehouse(spark, f"{run}/warehouse").create()
    stamp = dt.datetime(2020, 1, 1, tzinfo=UTC)
    landing = spark.createDataFrame(
        [("x", stamp, None, "Engineer", 1.0, 2.0, 12.0, "1"),
         ("y", stamp, "North", "J" * 101, 1.0, 2.0, 12.0, "1"),
         ("z", stamp, "North", "Engineer", float("nan"), 2.0, 12.0, "1"),
         ("w", stamp, "North", "Engineer", 1.0, 2.0, 12.0, "1")], schemas.LANDING)
    outcome = wh.merge(landing, strict=True)
    checks = {r["rule"]: r["violations"] for r in outcome.checks.collect()}
    assert checks["not_null_region"] == 1 and checks["max_length_job_title"] == 1
    assert checks["finite_salary"] == 1 and sum(checks.values()) == 3
    assert not outcome.written and wh.fact().count() == 0
    relaxed = wh.merge(landing)
    assert [r["uuid"] for r in relaxed.inserted.collect()] == ["w"]
    assert relaxed.quarantined.count() == 3


def test_empty_fact_gives_empty_marts(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-empty") + "/warehouse").create()
    assert wh.refresh_monthly_mart().count() == 0
    assert wh.refresh_region_job_mart().count() == 0


def test_fact_contract_counts_each_violation(spark):
    stamp = dt.datetime(2020, 1, 1, tzinfo=UTC)
    row = ("u", stamp, stamp, "North", "Engineer", 1.0, 2.0, 12, "POS")
    rows = [row, row, ("v", stamp, stamp, None, "J" * 101, 1.0, 2.0, 12, "POS")]
    got = {r["rule"]: r["violations"] for r in
           check_fact(spark.createDataFrame(rows, schemas.FACT)).collect()}
    assert got["unique_uuid"] == 1 and got["not_null_region"] == 1
    assert got["max_length_job_title"] == 1 and sum(got.values()) == 3
    assert len(got) == 13


def test_landing_table_skips_files_the_sink_never_committed(scenario):
    spark, run, decisions, wh, land = scenario
    assert land().count() == 6
    # A made-up stray file, as a crashed batch would leave behind without a commit.
    stray = spark.createDataFrame(
        [("zz", dt.datetime(2020, 1, 1, tzinfo=UTC), "N", "J", 1.0, 2.0, 3.0, "1")],
        schemas.LANDING)
    stray.coalesce(1).write.mode("append").parquet(f"{run}/landing")
    name = register_landing_table(spark, "scenario_landing", f"{run}/landing")
    assert read_landing_table(spark, name).where(F.col("uuid") == "zz").count() == 0


def test_every_stored_fact_file_is_sorted_by_creation_time(spark, sf001):
    reports.rewrite_fact_sorted(spark, sf001)
    folders = sorted(glob.glob(f"{work_root(spark)}/runs/rewrite-fact-*/warehouse/fact/v*"))
    files = glob.glob(f"{folders[-1]}/*.parquet")
    assert files
    for path in files:
        created = pq.read_table(path, columns=["created"]).column("created").to_pylist()
        assert created == sorted(created)


def test_register_declares_external_tables_and_resets(spark, sf001):
    from creditflow.plans import inputs

    wh = inputs.working_warehouse(spark, sf001, "test-register")
    wh.refresh_monthly_mart()
    wh.refresh_region_job_mart()
    names = wh.register("credit_test", reset=True)
    assert spark.table(names["fact"]).count() == wh.fact().count()
    again = wh.register("credit_test", reset=True)
    assert spark.table(again["monthly_mart"]).count() == wh.monthly_mart().count()
    assert wh.fact().count() > 0


def test_marts_kept_current_by_loads_equal_a_full_rebuild(spark, sf001):
    from creditflow.plans import inputs

    wh = inputs.working_warehouse(spark, sf001, "test-incremental")
    wh.refresh_marts()
    landing = inputs.landing(spark, sf001)
    outcome = wh.merge(landing)
    monthly, region_job = wh.update_marts()
    kept = {tuple(r) for r in monthly.collect()}, {tuple(r) for r in region_job.collect()}
    rebuilt_monthly, rebuilt_region_job = wh.refresh_marts()
    assert kept[0] == {tuple(r) for r in rebuilt_monthly.collect()}
    assert kept[1] == {tuple(r) for r in rebuilt_region_job.collect()}
    assert outcome.inserted.count() > 0


def test_marts_of_a_fact_with_a_load_for_every_row(spark, monkeypatch):
    """The loads a mart includes stay in tables: the program itself gets a few rows, however many there are."""
    from pyspark.sql.classic.dataframe import DataFrame

    # Made-up applications, each loaded on its own.
    rows = spark.range(3000).select(
        F.col("id").cast("string").alias("uuid"), F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("load_dt"),
        F.timestamp_seconds(F.col("id") * 86_400).alias("created"), F.lit("North").alias("region"),
        F.lit("Clerk").alias("job_title"), F.lit(1.0).alias("salary"), F.lit(2.0).alias("loan_amount"),
        F.lit(12).alias("period"), F.lit("POS").alias("res"))
    wh = Warehouse(spark, f"{new_run_dir(spark, 'test-many-loads')}/warehouse")
    wh.load_fact(rows.where("id % 2 = 0"))
    fetched = []
    collect = DataFrame.collect

    def counted(df):
        found = collect(df)
        fetched.append(max([len(found), *(len(v) for row in found for v in row if isinstance(v, list))]))
        return found

    monkeypatch.setattr(DataFrame, "collect", counted)
    wh.refresh_marts()
    # Loads with times between and around those that the marts include.
    rows.where("id % 2 = 1").write.mode("append").parquet(wh.fact_path)
    monthly, region_job = wh.update_marts()
    assert max(fetched, default=0) < 100
    monkeypatch.undo()
    assert [tuple(r) for r in region_job.collect()] == [("North", "Clerk", "POS", 3000)]
    assert monthly.select(F.sum("cnt")).first()[0] == 3000
    version = wh._monthly.current()
    wh.update_marts()
    assert wh._monthly.current() == version


def test_replacements_keep_earlier_versions(spark, sf0001):
    from creditflow.plans import inputs

    wh = inputs.working_warehouse(spark, sf0001, "test-versions")
    first = wh.fact_path
    first_rows = spark.read.parquet(first).count()
    wh.replace_fact(wh.fact().limit(5))
    assert wh.fact_path != first and wh.fact().count() == 5
    assert spark.read.parquet(first).count() == first_rows
    wh.refresh_monthly_mart()
    wh.refresh_monthly_mart()
    marts = glob.glob(f"{wh.root}/monthly_mart/v*")
    assert len(marts) == 2 and all(glob.glob(f"{m}/*.parquet") for m in marts)
    wh.update_marts()
    assert len(glob.glob(f"{wh.root}/monthly_mart/v*")) == 2
