"""Moving rows between the pipeline's declared shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StructType


def project_applications(df: DataFrame, schema: StructType,
                         renames: dict[str, str] | None = None) -> DataFrame:
    """Select, order and rename columns into ``schema``'s shape (no type change).

    ``renames`` maps a target column to the source column it comes from.
    """
    renames = renames or {}
    return df.select(*[F.col(renames.get(f.name, f.name)).alias(f.name) for f in schema.fields])


def conform_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each of ``schema``'s columns, by name, to its declared type.

    Text parses with ``try_cast`` (a bad value becomes null); a fractional
    number narrowing to an integer is rounded to the nearest integer rather
    than truncated.
    """
    columns = []
    for f in schema.fields:
        source = df.schema[f.name].dataType
        value = F.col(f.name)
        if isinstance(f.dataType, IntegerType) and isinstance(source, (DoubleType, FloatType)):
            value = F.round(value)
        columns.append(value.try_cast(f.dataType).alias(f.name))
    return df.select(*columns)
