"""Jobs that read sources: trailing-day increments, filtered loads and schema checks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.jobs._io import read
from dimloom.operators import audit_row_counts
from dimloom.sources import HR_SOURCES, check_sources, read_source, read_sources, trailing_days
from dimloom.sources.profile import profile_columns

DEFAULT_RUN_DATE = dt.date(2024, 7, 5)
ATTENDANCE_LOOKBACK_DAYS = 35
LEAVE_LOOKBACK_DAYS = 60


def source_filters(run_date: dt.date = DEFAULT_RUN_DATE) -> dict:
    """The nightly read filters: 35 trailing days of attendance, 60 of leave."""
    return {
        "attendance": trailing_days("work_date", run_date, ATTENDANCE_LOOKBACK_DAYS),
        "leave_records": trailing_days("work_date", run_date, LEAVE_LOOKBACK_DAYS),
    }


def fact_key_filters(run_date: dt.date = DEFAULT_RUN_DATE) -> dict:
    """Bounds on the stored work-fact grains a trailing-days refresh can touch.

    Every fact row comes from attendance dated on or after the attendance
    bound, so only stored grains from that day on need checking.
    """
    bound = run_date - dt.timedelta(days=ATTENDANCE_LOOKBACK_DAYS)
    return {"fact_employee_work": F.col("work_date") >= F.lit(bound)}


def attendance_trailing_35_days(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Attendance dated on or after ``run_date - 35 days``; no upper bound."""
    return read(spark, source_dir, "attendance", source_filters(run_date)["attendance"])


def leave_trailing_60_days(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Leave records dated on or after ``run_date - 60 days``; no upper bound."""
    return read(spark, source_dir, "leave_records", source_filters(run_date)["leave_records"])


def load_sources_filtered(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Read the ten sources with their filters at the scan and count rows and columns of each."""
    sources = read_sources(spark, source_dir, HR_SOURCES, source_filters(run_date))
    counts = audit_row_counts(sources, name_col="source_name")
    widths = spark.createDataFrame(
        [(name, len(df.columns)) for name, df in sources.items()], "source_name string, column_count int"
    )
    return counts.join(F.broadcast(widths), "source_name").select("source_name", "row_count", "column_count")


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which needed columns each source has, and their types; fails without employees."""
    sources = {name: read_source(spark, source_dir, name) for name in HR_SOURCES}
    return check_sources(spark, sources)


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, distinct values, ranges and the commonest value's rows for every column of every source."""
    profiles = [
        profile_columns(read_source(spark, source_dir, name)).select(F.lit(name).alias("source_name"), "*")
        for name in HR_SOURCES
    ]
    return reduce(DataFrame.unionByName, profiles)
