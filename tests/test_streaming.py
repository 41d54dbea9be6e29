"""Streaming operators across several micro-batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditflow import schemas
from creditflow.operators.joins import hot_keys, join_decisions, salting_plan
from creditflow.session import new_run_dir
from creditflow.sources.batches import BatchFolder
from creditflow.sources.topics import FileTopic
from creditflow.streaming import bounded_join
from creditflow.streaming.bounded_join import landed_pairs, start_bounded_join
from creditflow.streaming.dedupe import read_deduped, start_dedupe
from creditflow.streaming.sinks import await_all, parquet_sink

UTC = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _msg(key, value, offset, minutes, partition=0):
    return (key if key is None else key.encode(), value if value is None else value.encode(),
            "loan-requests", partition, offset, UTC + dt.timedelta(minutes=minutes))


def test_dedupe_keeps_smallest_offset_and_drops_late_copies(spark):
    run = new_run_dir(spark, "test-dedupe")
    topic = FileTopic(spark, f"{run}/topic", "loan-requests")
    # Made-up messages: copies share key, value and time; later ones arrive out of order.
    first = [_msg("a", "p", 5, 0), _msg("a", "p", 3, 0), _msg("b", "q", 4, 1),
             _msg(None, "r", 6, 2), _msg(None, "r", 7, 2), _msg("a", "p2", 8, 0)]
    second = [_msg("a", "p", 9, 0), _msg("b", "q", 10, 1), _msg("c", None, 11, 3),
              _msg("c", None, 12, 3), _msg("a", "p", 13, 5)]
    spark.createDataFrame(first, schemas.ENVELOPE).coalesce(1).write.parquet(topic.path)
    query = start_dedupe(topic.read_stream(max_files_per_trigger=1), f"{run}/out",
                         f"{run}/ckpt")
    await_all([query])
    spark.createDataFrame(second, schemas.ENVELOPE).coalesce(1).write.mode("append") \
        .parquet(topic.path)
    await_all([start_dedupe(topic.read_stream(max_files_per_trigger=1), f"{run}/out",
                            f"{run}/ckpt")])
    offsets = sorted(r["offset"] for r in read_deduped(spark, f"{run}/out").collect())
    assert offsets == [3, 4, 6, 8, 11, 13]


def test_bounded_join_matches_only_within_the_delay(spark):
    requests = spark.createDataFrame(
        [_msg("a", "N,J,1,2,3", 0, 0), _msg("b", "N,J,1,2,3", 1, 0),
         _msg("c", "N,J,1,2,3", 2, 0)], schemas.ENVELOPE)
    decisions = spark.createDataFrame(
        [_msg("a", "1", 0, 10), _msg("b", "1", 1, 11), _msg("c", "0", 2, -1)], schemas.ENVELOPE)
    got = join_decisions(requests, decisions, max_delay="10 minutes").collect()
    assert [r["uuid"] for r in got] == ["a"]


def test_no_task_gets_all_messages_of_a_hot_key(spark):
    # Made-up topics: one application sent 40 times and decided 30 times, and an ordinary one.
    requests = spark.createDataFrame([_msg("hot", "N,J,1,2,3", i, i) for i in range(40)] + [_msg("b", "N,J,1,2,3", 40, 0)],
                                     schemas.ENVELOPE)
    decisions = spark.createDataFrame([_msg("hot", "1", i, i) for i in range(30)] + [_msg("b", "1", 30, 0)], schemas.ENVELOPE)
    assert hot_keys(requests, min_share=0.5) == [b"hot"]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "200"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_decisions(requests, decisions, hot=[b"hot"], hot_buckets=16, keep_decided=True)
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    pairs = [(r["created"], r["decided"]) for r in rows if r["uuid"] == "hot"]
    assert len(pairs) == len(set(pairs)) == 1200 and len(rows) == 1201
    for column, total in (("created", 40), ("decided", 30)):
        seen = {}
        for r in rows:
            seen.setdefault(r["task"], set()).add(r[column])
        assert len(seen) > 8 and max(map(len, seen.values())) < 0.7 * total


def test_stream_join_equals_batch_join(spark, sf0001):
    run = new_run_dir(spark, "test-stream-join")
    from creditflow.plans import inputs

    batch = join_decisions(inputs.request_messages(spark, sf0001),
                           inputs.decision_messages(spark, sf0001))
    stream = join_decisions(inputs.request_stream(spark, sf0001),
                            inputs.decision_stream(spark, sf0001))
    await_all([parquet_sink(stream, f"{run}/landing", f"{run}/ckpt")])
    landed = spark.read.schema(schemas.LANDING).parquet(f"{run}/landing")
    assert landed.exceptAll(batch).count() == 0 and batch.exceptAll(landed).count() == 0


def test_salting_plan_is_kept_with_the_checkpoint(spark):
    folder = new_run_dir(spark, "test-salting") + "/salting"
    assert salting_plan(spark, folder, [b"a", b"b"], 16) == ([b"a", b"b"], 16)
    assert salting_plan(spark, folder, [b"c"], 4) == ([b"a", b"b"], 16)
    even = new_run_dir(spark, "test-salting") + "/salting"
    assert salting_plan(spark, even, [], 16) == ([], 16)
    assert salting_plan(spark, even, [b"x"], 16) == ([], 16)
    # An empty topic tells nothing about its keys: all are salted, for good.
    empty = new_run_dir(spark, "test-salting") + "/salting"
    no_messages = spark.createDataFrame([], schemas.ENVELOPE)
    assert salting_plan(spark, empty, lambda: hot_keys(no_messages), 16) == (None, None)
    assert salting_plan(spark, empty, [b"x"], 16) == (None, None)


def test_late_messages_complete_their_pairs_once(spark, monkeypatch):
    run = new_run_dir(spark, "test-bounded")
    requests = FileTopic(spark, f"{run}/requests", "loan-requests")
    decisions = FileTopic(spark, f"{run}/decisions", "loan-decisions")
    year, payload = 525_600, "N,J,1,2,3"
    # Made-up arrivals: either side of a pair comes first, up to three years late, around midnight and twice.
    arrivals = [
        ([_msg("a", payload, 0, 3 * year), _msg("b", payload, 1, -5), _msg("n", "no fields", 2, 0)], [_msg("a", "1", 0, 3 * year + 10)]),
        ([_msg("c", payload, 3, 0), _msg("a", payload, 4, 3 * year + 1)], [_msg("b", "0", 1, 4), _msg(None, "1", 2, 0)]),
        ([_msg("a", payload, 5, 7)], [_msg("c", "1", 3, 10), _msg("c", None, 4, 0), _msg("c", "1", 5, 11), _msg("a", "1", 6, 6)]),
        ([_msg("b", payload, 1, -5)], [_msg("a", "0", 7, 17), _msg("a", "0", 7, 17)]),
    ]

    def join():
        await_all(start_bounded_join(requests.read_stream(), decisions.read_stream(), run, f"{run}/ckpt", dt.timedelta(minutes=10)))

    for number, (sent, decided) in enumerate(arrivals):
        for topic, messages in ((requests, sent), (decisions, decided)):
            spark.createDataFrame(messages, schemas.ENVELOPE).coalesce(1).write.mode("append").parquet(topic.path)
        if number == 2:  # the job dies after storing the messages, and again before the pairs are committed
            for broken in ("new_pairs", "landed"):
                with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
                    if broken == "new_pairs":
                        patch.setattr(bounded_join, "new_pairs", _stop)
                    else:
                        patch.setattr(bounded_join, "join_within", _stop)
                    join()
        join()
    wanted = join_decisions(requests.read(), decisions.read(), max_delay="10 minutes")
    landed = landed_pairs(spark, run)
    assert landed.exceptAll(wanted).count() == 0 and wanted.exceptAll(landed).count() == 0
    assert sorted(r["uuid"] for r in landed.collect()) == ["a"] * 4 + ["b", "b", "c", "c"]


def _stop(*_):
    raise RuntimeError("stopped")


def test_a_batch_reads_only_days_in_reach(spark):
    run = new_run_dir(spark, "test-days")
    store = BatchFolder(spark, run, bounded_join.STORED, "day")
    for number, minutes in enumerate((0, 100 * 1440, 100 * 1440 + 5)):
        message = spark.createDataFrame([_msg("a", "N,J,1,2,3", number, minutes)], schemas.ENVELOPE)
        store.add(number, bounded_join._stored(message, is_request=number < 2))
    files = bounded_join.new_pairs(store, 2, dt.timedelta(minutes=10)).inputFiles()
    assert not any("batch=0-" in file for file in files) and any("batch=1-" in file for file in files)


def test_hot_keys_of_either_topic_are_found(spark):
    # Made-up topics: 300 keys with equal shares in one, a single frequent key in the other.
    requests = spark.createDataFrame([_msg(f"k{i % 300}", "N,J,1,2,3", i, 0) for i in range(3000)], schemas.ENVELOPE)
    decisions = spark.createDataFrame([_msg("often", "1", i, 0) for i in range(9)] + [_msg(None, "1", 9, 0)], schemas.ENVELOPE)
    assert hot_keys(requests, decisions, min_share=0.001) == sorted([b"often", *(f"k{i}".encode() for i in range(300))])
    assert hot_keys(requests, decisions, min_share=0.01) == [b"often"]
