"""The message payload codec and the SQL functions over payloads."""

import pytest
from pyspark.sql import functions as F

from creditflow.functions.payload import register_payload_field_function, register_score_function
from creditflow.operators.messages import (
    decode_decisions, decode_requests, encode_requests, quarantine_requests,
)
from creditflow.schemas import ENVELOPE, REQUEST

# Made-up applications and payloads for the tests, including deliberately broken ones.
PAYLOADS = [
    (0, "a", "North,Engineer,100000,240000,12", None),
    (1, "b", "North,Engineer,100000,240000,12,extra", None),
    (2, "c", None, "null_value"),
    (3, "d", "North,Engineer", "too_few_fields"),
    (4, "e", "", "too_few_fields"),
    (5, "f", "North,Engineer,abc,240000,12", "bad_number"),
    (6, "g", "North,Engineer,NaN,240000,12", "bad_number"),
    (7, "h", "North,Engineer,Infinity,240000,12", "bad_number"),
    (8, "i", "North,Engineer, Senior,100000,240000,12", "bad_number"),
    (9, "j", " North , Engineer ,  100000 ,240000,\t12", None),
    (10, None, "South,Analyst,1e5,2.4e5,12.0", None),
    (11, "k", "North,Engineer,1e999,240000,12", "bad_number"),
    (12, "l", "North,Engineer,,240000,12", "bad_number"),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(None if k is None else k.encode(), None if v is None else v.encode(), "t", 0, off,
             None) for off, k, v, _ in PAYLOADS]
    return spark.createDataFrame(rows, ENVELOPE)


def test_valid_and_invalid_partition_every_message(messages):
    good = {r["offset"]: r for r in decode_requests(messages).collect()}
    bad = {r["offset"]: r["reason"] for r in quarantine_requests(messages).collect()}
    assert set(good) | set(bad) == {p[0] for p in PAYLOADS}
    assert not set(good) & set(bad)
    for off, _, _, reason in PAYLOADS:
        if reason is None:
            assert off in good
        else:
            assert bad[off] == reason


def test_decoded_fields_keep_text_and_parse_numbers(messages):
    good = {r["offset"]: r for r in decode_requests(messages).collect()}
    assert good[1]["region"] == "North" and good[1]["period"] == 12.0
    assert good[9]["region"] == " North " and good[9]["job_title"] == " Engineer "
    assert good[9]["salary"] == 100000.0 and good[9]["period"] == 12.0
    assert good[10]["uuid"] is None and good[10]["salary"] == 100000.0


def test_encode_writes_plain_fields_and_nulls_whole_payload(spark):
    rows = [("u1", "North", "Chef, Head", 100, -5, 12), ("u2", "North", None, 1, 2, 3),
            (None, "N", "J", 1, 2, 3)]
    out = encode_requests(spark.createDataFrame(rows, REQUEST)).collect()
    assert out[0]["key"] == b"u1" and out[0]["value"] == b"North,Chef, Head,100,-5,12"
    assert out[1]["value"] is None
    assert out[2]["key"] is None and out[2]["value"] == b"N,J,1,2,3"


def test_decisions_are_passed_through_as_text(spark):
    rows = [(b"a", b"1.0", "t", 0, 0, None), (b"b", None, "t", 0, 1, None)]
    out = decode_decisions(spark.createDataFrame(rows, ENVELOPE)).collect()
    assert [(r["uuid"], r["target"]) for r in out] == [("a", "1.0"), ("b", None)]


def test_payload_field_function(spark):
    fn = register_payload_field_function(spark)
    row = spark.sql(f"SELECT {fn}('a,,b', 1) AS f1, {fn}('a,,b', 3) AS f3, "
                    f"{fn}(NULL, 0) AS n").first()
    assert row["f1"] == "" and row["f3"] is None and row["n"] is None


def test_score_function_never_approves_a_broken_payload(spark, messages):
    fn = register_score_function(spark, (1e-5, -1e-6, 0.01), -0.5)
    messages.createOrReplaceTempView("payload_cases")
    got = {r["offset"]: r["decision"] for r in spark.sql(
        f"SELECT offset, {fn}(CAST(value AS STRING)) AS decision FROM payload_cases").collect()}
    for off, _, _, reason in PAYLOADS:
        if reason is not None:
            assert got[off] is None
    # 1e-5 * 100000 - 1e-6 * 240000 + 0.01 * 12 - 0.5 = 0.38 > 0
    assert got[0] == 1
    expected = decode_requests(messages).select(
        "offset", (F.lit(1e-5) * F.col("salary") - F.lit(1e-6) * F.col("loan_amount")
                   + F.lit(0.01) * F.col("period") - F.lit(0.5) > 0).cast("int").alias("d"))
    for r in expected.collect():
        assert got[r["offset"]] == r["d"]
