"""Headed CSV files of applications: the request file and the labelled history.

Spark's CSV writer trims leading and trailing white space by default and
writes null and empty text alike unless told otherwise. These helpers keep
every value: white space is written as is, null is an unquoted empty field
and empty text a quoted one, so a round trip loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from creditflow.operators.shapes import conform_types
from creditflow.schemas import HISTORY, REQUEST

_KEEP_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
# On read, the CSV parser hands back ``nullValue`` for an unquoted empty field and
# ``emptyValue`` for a quoted one; a marker no real field holds keeps them apart.
_UNQUOTED_EMPTY = "\u0000unquoted-empty\u0000"
_READ_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _UNQUOTED_EMPTY,
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    # Quoted text may hold line breaks. Such files can't be split, so the writer keeps them small.
    "multiLine": "true",
    "lineSep": "\n",
}
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a headed CSV folder of ``df`` at ``path``.

    An existing folder is an error unless ``replace`` is set; set it only for
    a folder the caller made itself.
    """
    mode = "overwrite" if replace else "errorifexists"
    df.write.mode(mode).options(header="true", lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE, **_KEEP_TEXT).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType = REQUEST) -> DataFrame:
    """Read a headed CSV with declared, nullable columns bound by position.

    A field that does not parse as its declared type becomes null.
    """
    return spark.read.options(header="true", enforceSchema="true", **_READ_TEXT) \
        .schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str,
                      conform_to: StructType | None = HISTORY) -> DataFrame:
    """Read a headed CSV inferring column types, then conform to ``conform_to``.

    Inference gives the narrowest type that fits the data (an int column
    where the values happen to be small); conforming casts each column, by
    name, to the declared type so downstream code sees stable types. Declared text
    is read as text: inference would turn ``007`` into a number.
    """
    df = spark.read.options(header="true", inferSchema="true", **_READ_TEXT).csv(path)
    if conform_to is None:
        return df
    text = {field.name for field in conform_to if isinstance(field.dataType, StringType)}
    schema = StructType([StructField(f.name, StringType() if f.name in text else f.dataType) for f in df.schema])
    return conform_types(spark.read.options(header="true", **_READ_TEXT).schema(schema).csv(path), conform_to)
