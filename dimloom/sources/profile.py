"""Column profiles: what a delivery holds, before anything is loaded from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampNTZType, TimestampType


def _entry(name: str, kind: DataType) -> Column:
    """A column's value as text to tell values apart, and as a number or time to range over."""
    value = F.col(f"`{name}`")
    number, time = F.lit(None).cast("double"), F.lit(None).cast("timestamp_ntz")
    if isinstance(kind, NumericType):
        number = F.when(~F.isnan(value.cast("double")), value.cast("double"))
        # adding 0 gives 0.0 and -0.0 the same text
        value = value + F.lit(0).cast(kind) if kind.typeName() in ("double", "float") else value
    elif isinstance(kind, DateType | TimestampType | TimestampNTZType):
        time = value.cast("timestamp_ntz")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(isinstance(kind, StringType)).alias("is_text"),
        value.cast("string").alias("value"),
        number.alias("number"),
        time.alias("time"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, nulls, distinct values, rows of the commonest value, and ranges.

    Numbers and times have their smallest and largest value, text the lengths of
    its shortest and longest in characters. NaN is a value, but no bound of a range.
    An empty table has a row per column too.

    The table is read once. Values are counted before they are shuffled, so a very
    common one costs a row per task.
    """
    entries = df.select(F.inline(F.array(*[_entry(f.name, f.dataType) for f in df.schema.fields])))
    counted = entries.groupBy("column_name", "is_text", "value", "number", "time").agg(F.count(F.lit(1)).alias("n"))
    # a NULL counted zero times keeps the columns of an empty table in the result
    names = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, StringType)).alias("is_text"))
        for f in df.schema.fields
    ]
    listed = df.sparkSession.range(0, 1, 1, 1).select(F.inline(F.array(*names)), F.lit(0).cast("bigint").alias("n"))
    present, length = F.col("value").isNotNull(), F.when(F.col("is_text"), F.length("value"))
    return (
        counted.unionByName(listed, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("null_count"),
            F.count("value").alias("distinct_values"),
            F.coalesce(F.max(F.when(present, F.col("n"))), F.lit(0)).alias("top_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )
    )
