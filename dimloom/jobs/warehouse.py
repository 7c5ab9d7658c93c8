"""Jobs that build the warehouse's dimensions and facts from the raw sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom import plans
from dimloom.functions import clean_trim
from dimloom.operators import join_asof_latest, latest_in_effect
from dimloom.sources import read_source, trailing_days

ATTENDANCE_LOOKBACK_DAYS = 35
LEAVE_LOOKBACK_DAYS = 60
DEFAULT_RUN_DATE = dt.date(2024, 7, 5)


def _read(spark: SparkSession, source_dir: str, name: str, where=None, required: bool = True) -> DataFrame:
    return read_source(spark, source_dir, name, where=where, required=required)


def fact_employee_work(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship fact over the whole sources, one row per (employee_hk, work_date)."""
    return plans.fact_employee_work(
        _read(spark, source_dir, "attendance"),
        _read(spark, source_dir, "employees"),
        _read(spark, source_dir, "leave_records"),
        _read(spark, source_dir, "job_history"),
        _read(spark, source_dir, "jobs"),
    )


def fact_employee_work_natural_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """The work fact kept at (employee_id, work_date), so unknown employees stay apart."""
    return plans.fact_employee_work(
        _read(spark, source_dir, "attendance"),
        _read(spark, source_dir, "employees"),
        _read(spark, source_dir, "leave_records"),
        _read(spark, source_dir, "job_history"),
        _read(spark, source_dir, "jobs"),
        grain="natural",
    )


def fact_employee_work_trailing(
    spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """The work fact as the nightly job builds it: the last 35 days of attendance, 60 of leave."""
    return plans.fact_employee_work(
        _read(spark, source_dir, "attendance", trailing_days("work_date", run_date, ATTENDANCE_LOOKBACK_DAYS)),
        _read(spark, source_dir, "employees"),
        _read(spark, source_dir, "leave_records", trailing_days("work_date", run_date, LEAVE_LOOKBACK_DAYS)),
        _read(spark, source_dir, "job_history"),
        _read(spark, source_dir, "jobs"),
    )


def fact_work_missing_optional_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The work fact when leave and job history are absent: zero leave, NULL job key."""
    return plans.fact_employee_work(
        _read(spark, source_dir, "attendance"), _read(spark, source_dir, "employees"), None, None, None
    )


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension with cleansed personal and contact attributes."""
    return plans.dim_employee(
        _read(spark, source_dir, "employees"),
        _read(spark, source_dir, "employee_personal", required=False),
        _read(spark, source_dir, "employee_contact", required=False),
    )


def dim_employee_missing_personal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension when the personal source is absent (typed empty stand-in)."""
    return plans.dim_employee(
        _read(spark, source_dir, "employees"), None, _read(spark, source_dir, "employee_contact", required=False)
    )


def dim_employee_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each employee's details and email, with the time it was valid."""
    names = ("employees", "employee_personal", "employee_contact")
    return plans.dim_employee_history(*[_read(spark, source_dir, name) for name in names])


def dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department dimension: hash key and trimmed name."""
    return plans.dim_department(_read(spark, source_dir, "departments"))


def dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job dimension: hash key and trimmed title."""
    return plans.dim_job(_read(spark, source_dir, "jobs"))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension: hash key and title-cased city."""
    return plans.dim_location(_read(spark, source_dir, "office_locations"))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: the attended days and their yyyyMMdd keys."""
    return plans.dim_date(_read(spark, source_dir, "attendance"))


def fact_payroll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll fact: gross, tax and net pay in cents, one row per payroll id."""
    return plans.fact_payroll(_read(spark, source_dir, "payroll_transactions"))


def payroll_latest_correction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll lines with corrections applied: the latest loaded version per id."""
    return plans.payroll_latest(_read(spark, source_dir, "payroll_transactions"))


def payroll_fact_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrected payroll lines with the employee hash key and pay-period date key, joining the star."""
    return plans.payroll_by_employee(
        _read(spark, source_dir, "payroll_transactions"), _read(spark, source_dir, "employees")
    )


def job_in_effect_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every attendance row with the job its employee held that day (as-of join)."""
    att = _read(spark, source_dir, "attendance").select(
        "attendance_id", "employee_id", F.to_date("work_date").alias("day")
    )
    hist = plans.job_history_dates(_read(spark, source_dir, "job_history"))
    return join_asof_latest(
        att,
        hist,
        fact_key="employee_id",
        dim_key="employee_id",
        asof_col="day",
        dim_start_col="start_date",
        dim_end_col="end_date",
        select_cols=["job_id"],
        start_alias="job_start",
    ).select("attendance_id", "employee_id", "day", "job_id", "job_start")


def job_history_current_job(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Each employee's job in effect on ``as_of``, with its cleaned title."""
    employees = _read(spark, source_dir, "employees").select("employee_id")
    probes = employees.where(F.col("employee_id").isNotNull()).select(
        "employee_id", F.lit(as_of).alias("as_of")
    )
    hist = plans.job_history_dates(_read(spark, source_dir, "job_history"))
    best = latest_in_effect(probes, hist, "employee_id", "as_of", "start_date", "end_date", ["job_id"])
    titles = (
        _read(spark, source_dir, "jobs")
        .select("job_id", clean_trim("job_title").alias("job_title"))
        .groupBy("job_id")
        .agg(F.max("job_title").alias("job_title"))
    )
    return (
        employees.join(best.drop("as_of"), "employee_id", "left")
        .join(titles, "job_id", "left")
        .select("employee_id", "job_id", "job_title")
    )
