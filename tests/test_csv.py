"""CSV files keep every value on a round trip."""

import unicodedata

from creditflow.schemas import HISTORY
from creditflow.session import new_run_dir
from creditflow.sources.csv_files import read_csv_inferred, read_csv_typed, write_csv


def test_round_trip_keeps_text_and_nulls(spark):
    nfd = unicodedata.normalize("NFD", "Geschäftsführerin")
    # Made-up history rows with awkward text.
    rows = [("u1", "  North ", "Chef, Head", 100000, 2000000, 12, 1),
            ("u2", "", nfd, None, 5, None, 0),
            ("u3", None, "a  b", 3, 4, 5, 0),
            ("u4", "two\nlines", "with\r\nboth\rkinds", 3, 4, 5, 0)]
    path = new_run_dir(spark, "test-csv") + "/history"
    write_csv(spark.createDataFrame(rows, HISTORY), path)
    back = sorted(tuple(r) for r in read_csv_inferred(spark, path, HISTORY).collect())
    assert back == sorted(rows)
    numbers_only = [("007", "01", "1.0", 3, 4, 5, 0)]
    path = new_run_dir(spark, "test-csv") + "/history"
    write_csv(spark.createDataFrame(numbers_only, HISTORY), path)
    assert [tuple(r) for r in read_csv_inferred(spark, path, HISTORY).collect()] == numbers_only
    typed = read_csv_typed(spark, path, HISTORY)
    assert typed.schema == HISTORY
