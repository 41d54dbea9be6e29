"""The affordability rule and the result codes."""

from pyspark.sql import functions as F

from creditflow.functions.rules import affordability_label, decision_result


def test_label_boundary(spark):
    rows = [(100000, 359999, 12, 1), (100000, 360000, 12, 0), (100000, 360001, 12, 0),
            (100000, 360000, 0, None), (0, 360000, 12, None), (None, 360000, 12, None),
            (-100000, 360000, 12, 1)]
    df = spark.createDataFrame(rows, "salary bigint, loan_amount bigint, period int, want int")
    for r in df.select(affordability_label().alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_result_codes(spark):
    cases = {"1": "POS", " 1": "POS", "1.0": "POS", "01": "POS", "+1": "POS", "1\t": "POS",
             "0": "NEG", "0.0": "NEG", "": "NEG", "yes": "NEG", "1e0": "NEG", "2": "NEG", "-1": "NEG", ".1": "NEG", "1.": "POS",
             "0.9999999999999999999": "NEG", "1.0000000000000000001": "NEG", "1." + "0" * 50: "POS",
             None: "NEG"}
    df = spark.createDataFrame([(k,) for k in cases], "target string")
    got = {r["target"]: r["res"] for r in df.select("target", decision_result().alias("res"))
           .collect()}
    assert got == cases
    assert df.select(decision_result()).schema.fields[0].dataType.simpleString() == "string"
    assert df.where(F.col("target").isNull()).count() == 1
