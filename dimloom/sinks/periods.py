"""Tables kept in monthly partitions, of which a period can be replaced."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.session import run_folder

#: The partition column: the first day of the month.
MONTH = "partition_month"


def monthly(df: DataFrame, day: str) -> DataFrame:
    return df.withColumn(MONTH, F.trunc(day, "month").cast("date"))


def write_months(df: DataFrame, folder: str, day: str) -> None:
    """Write ``df`` under ``folder``, one partition per month of ``day``; only months with rows are replaced.

    Rows are spread over the tasks by month and a part of their hash, so a
    month may have several files and no task holds a whole one.
    """
    dealt = monthly(df, day).repartition(MONTH, F.pmod(F.xxhash64(*df.columns), F.lit(4)))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(folder)


def read_months(spark: SparkSession, folder: str, schema: Mapping[str, str], where: Column | None = None) -> DataFrame:
    """The rows under ``folder``; ``where`` may use :data:`MONTH` to read some partitions only."""
    columns = ", ".join(f"`{name}` {kind}" for name, kind in [*schema.items(), (MONTH, "date")])
    rows = spark.read.schema(columns).parquet(folder)
    return (rows if where is None else rows.where(where)).select(*schema)


def replace_period(
    spark: SparkSession, folder: str, rebuilt: DataFrame, day: str, first: dt.date, last: dt.date, schema: Mapping[str, str]
) -> None:
    """Replace the stored rows of ``first`` to ``last`` (both included) by those of ``rebuilt``.

    Only the partitions of those months are read and written; rows of other days
    in them, and rows without a day, stay as they are. What a month will hold is
    written elsewhere first, so a run that stops can be repeated, and repeating
    a finished one changes nothing.
    """
    months = F.col(MONTH).between(F.lit(first.replace(day=1)), F.lit(last))
    inside = F.col(day).between(F.lit(first), F.lit(last))
    others = read_months(spark, folder, schema, months).where(~inside)
    staged = run_folder(spark, "period")
    write_months(others.unionByName(rebuilt.where(inside).select(*schema)), staged, day)
    fresh = read_months(spark, staged, schema)
    write_months(fresh, folder, day)
    # a month that lost all its rows has no partition among the new ones
    before = monthly(read_months(spark, folder, schema, months), day).select(MONTH).distinct()
    after = monthly(fresh, day).select(MONTH).distinct()
    for row in before.join(after, MONTH, "left_anti").collect():
        fresh.limit(0).write.mode("overwrite").parquet(f"{folder}/{MONTH}={row[0].isoformat()}")
