"""Compacting a landing folder while a stream fills it, with failures midway."""

import datetime as dt

import pytest

from creditflow import schemas
from creditflow.session import new_run_dir
from creditflow.sources.compaction import CompactedFolder
from creditflow.sources.versions import VersionedFolder
from creditflow.streaming.sinks import await_all, parquet_sink

ROW = (dt.datetime(2024, 1, 1), " N ", None, float("nan"), 2.5, 3.0, " 1")


def _land(spark, run, first):
    """The stream lands five made-up rows, each in a file of its own; half of them are repeated rows."""
    rows = [(f"id{(first + i) // 2}", *ROW) for i in range(5)]
    spark.createDataFrame(rows, schemas.LANDING_STORED).repartition(5).write.mode("append").parquet(f"{run}/source")
    arriving = spark.readStream.schema(schemas.LANDING_STORED).option("maxFilesPerTrigger", "1").parquet(f"{run}/source")
    await_all([parquet_sink(arriving, f"{run}/landing", f"{run}/ckpt")])
    return rows


def test_every_row_is_found_once_at_any_moment(spark, monkeypatch):
    run = new_run_dir(spark, "test-compaction")
    rows = _land(spark, run, 0)
    landing = CompactedFolder(spark, f"{run}/landing", f"{run}/compacted", schemas.LANDING_STORED)

    def check(expected_files=None):
        found = sorted(map(repr, landing.read().collect()))
        wanted = spark.createDataFrame(rows, schemas.LANDING_STORED).collect()
        assert found == sorted(map(repr, wanted))
        assert expected_files is None or len(landing.files()) == expected_files

    check()
    assert len(landing.files()) >= 3
    open_reader = landing.read()
    assert landing.compact() >= 3
    check(1)
    assert open_reader.count() == len(rows)  # files of earlier readers stay
    assert landing.compact() == 0  # nothing new

    rows += _land(spark, run, 3)  # the stream goes on from its checkpoint
    check()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(VersionedFolder, "commit", _stop)
        landing.compact()
    check()
    # A file that no batch committed is never copied.
    spark.createDataFrame(rows[:1], schemas.LANDING_STORED).write.mode("append").parquet(f"{run}/landing")
    rows += _land(spark, run, 6)
    assert landing.compact() > 1
    check(1)
    kept = landing.files()
    rows += _land(spark, run, 9)
    landing.compact(target_bytes=1)  # large enough already: earlier files stay
    assert kept < landing.files()
    check()


def _stop(*_):
    raise RuntimeError("stopped")
