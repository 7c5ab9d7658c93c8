"""Reports over the sources and the warehouse: data-quality findings and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom import plans
from dimloom.functions import (
    cast_decimal,
    clean_lower,
    clean_trim_lower,
    month_start,
    parse_decimal_text,
)
from dimloom.jobs._io import read
from dimloom.jobs.joins import department_keys, org_keys
from dimloom.jobs.warehouse import fact_employee_work
from dimloom.operators import interval_islands, overlapping_pairs
from dimloom.plans.warehouse import attendance_days

TRAILING_REFRESH_DAYS = 35


def attendance_late_arrivals(
    spark: SparkSession, source_dir: str, lookback_days: int = TRAILING_REFRESH_DAYS
) -> DataFrame:
    """Attendance rows that landed more than ``lookback_days`` after their work day."""
    att = read(spark, source_dir, "attendance")
    lag = F.datediff(F.to_date("loaded_at"), F.to_date("work_date")).cast("int")
    return att.select("attendance_id", "employee_id", "work_date", "loaded_at", lag.alias("lag_days")).where(
        F.col("work_date").isNotNull() & (F.col("lag_days") > lookback_days)
    )


def attendance_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance whose employee is NULL or unknown, summarised per employee id.

    Attendance is summarised per employee first (combined map-side, so a
    busy account is one row per task before the shuffle); only then are
    the known employees removed, joining one row per id.
    """
    att = read(spark, source_dir, "attendance").select("employee_id", F.to_date("work_date").alias("day"))
    per_id = att.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    known = read(spark, source_dir, "employees").select("employee_id").distinct()
    return per_id.join(known, "employee_id", "left_anti")


def attendance_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full attendance rows delivered more than once, with how many copies."""
    att = read(spark, source_dir, "attendance")
    cols = ["attendance_id", "employee_id", "work_date", "hours_worked", "source_system", "loaded_at"]
    return att.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def attendance_source_system_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clock-in rows and distinct employees per month and normalised source system.

    The source system is trimmed of spaces and lower-cased (`BADGE` and
    `badge` together); a NULL work date gives a NULL month. Rows count
    repeated rows each time.
    """
    att = read(spark, source_dir, "attendance")
    return att.groupBy(
        month_start(F.to_date("work_date")).alias("month"), clean_trim_lower("source_system").alias("source_system")
    ).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("employee_id").alias("employees"))


def work_fact_split_shift_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee-days with several clock-ins: hours the work fact keeps, the summed hours, and the difference.

    A record is one distinct (attendance_id, employee_id, work_date,
    hours_worked, source_system), so exact copies and re-deliveries count
    once. Days with at least two records are reported; hours are rounded to
    cents before summing, NULL hours are ignored.
    """
    att = read(spark, source_dir, "attendance")
    records = att.select(
        "attendance_id", "employee_id", "work_date", "hours_worked", "source_system"
    ).distinct()
    per_day = records.groupBy("employee_id", F.to_date("work_date").alias("work_date")).agg(
        F.count(F.lit(1)).alias("clock_ins"),
        F.max(cast_decimal("hours_worked", 10, 2)).alias("largest_hours"),
        F.sum(cast_decimal("hours_worked", 10, 2)).alias("total_hours"),
    )
    return per_day.where(F.col("clock_ins") >= 2).withColumn(
        "dropped_hours", F.col("total_hours") - F.col("largest_hours")
    )


def job_history_unknown_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """History rows whose job is NULL or missing from the job master, per job id."""
    hist = read(spark, source_dir, "job_history").select("employee_id", "job_id")
    known = read(spark, source_dir, "jobs").select("job_id").distinct()
    unknown = hist.join(known, "job_id", "left_anti")
    return unknown.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("history_rows"), F.countDistinct("employee_id").alias("employees")
    )


def _valid_history(spark: SparkSession, source_dir: str) -> DataFrame:
    hist = plans.job_history_dates(read(spark, source_dir, "job_history"))
    return hist.where(
        F.col("start_date").isNotNull()
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    )


def job_history_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees whose valid job intervals overlap, with the number of overlapping pairs."""
    valid = _valid_history(spark, source_dir)
    counts = overlapping_pairs(valid, ["employee_id"], "start_date", "end_date")
    return counts.where(F.col("overlapping_pairs") > 0).select("employee_id", "valid_rows", "overlapping_pairs")


def job_tenure_islands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous tenures per employee and job: overlapping or adjacent intervals merged."""
    valid = _valid_history(spark, source_dir).where(
        F.col("employee_id").isNotNull() & F.col("job_id").isNotNull()
    )
    return interval_islands(valid, ["employee_id", "job_id"], "start_date", "end_date", gap_days=1).select(
        "employee_id", "job_id", "tenure_start", "tenure_end", "rows_merged"
    )


def employee_contact_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with at least two distinct normalised emails, and the one the dimension keeps."""
    con = read(spark, source_dir, "employee_contact")
    per = con.groupBy("employee_id").agg(
        F.countDistinct(clean_trim_lower("email")).alias("emails"), F.max(clean_lower("email")).alias("chosen")
    )
    return per.where(F.col("emails") >= 2)


def hours_by_job_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours worked and leave taken per job and calendar month."""
    fact = fact_employee_work(spark, source_dir)
    per = fact.groupBy(month_start("work_date").alias("month"), "job_hk").agg(
        F.sum("hours_worked").alias("hours_worked"),
        F.sum("leave_hours").alias("leave_hours"),
        F.count(F.lit(1)).alias("employee_days"),
    )
    titles = plans.dim_job(read(spark, source_dir, "jobs"))
    return per.join(titles, "job_hk", "left").select(
        "month", "job_hk", "job_title", "hours_worked", "leave_hours", "employee_days"
    )


def leave_hours_by_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leave hours per normalised type, status and month, with unreadable entries counted."""
    leave = read(spark, source_dir, "leave_records").select(
        month_start("work_date").alias("month"),
        clean_trim_lower("leave_type").alias("leave_type"),
        clean_trim_lower("status").alias("status"),
        parse_decimal_text("leave_hours", 10, 2).alias("hours"),
        "employee_id",
    )
    return leave.groupBy("month", "leave_type", "status").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("hours").isNull()).alias("unreadable"),
        F.sum("hours").alias("leave_hours"),
        F.countDistinct("employee_id").alias("employees"),
    )


def headcount_by_department_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee and active headcount per department and office location."""
    departments = read(spark, source_dir, "departments")
    locations = read(spark, source_dir, "office_locations")
    emp = org_keys(read(spark, source_dir, "employees"), departments, locations)
    counts = emp.groupBy("department_hk", "location_hk").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(clean_trim_lower("employment_status") == F.lit("active")).alias("active"),
    )
    dep = plans.dim_department(departments)
    loc = plans.dim_location(locations)
    return (
        counts.join(dep, "department_hk", "left")
        .join(loc, "location_hk", "left")
        .select("department_hk", "location_hk", "department_name", "city", "employees", "active")
    )


def workforce_monthly_snapshot(
    spark: SparkSession, source_dir: str, last_month: dt.date = dt.date(2024, 6, 1)
) -> DataFrame:
    """Headcount at month end, hires and leavers per month and department, for turnover reporting.

    Employees without a hire date, or who left before it, are left out. Hires
    and leavers are counted per month first; headcounts are their running
    difference, carried over months without changes. Months in which all three
    are 0 have no row.
    """
    departments = read(spark, source_dir, "departments")
    staff = department_keys(read(spark, source_dir, "employees"), departments).where(
        "hire_date is not null and (termination_date is null or termination_date >= hire_date)"
    )
    moves = F.array(
        F.struct(month_start("hire_date").alias("start"), F.lit(1).alias("hired"), F.lit(0).alias("left")),
        F.struct(month_start("termination_date").alias("start"), F.lit(0).alias("hired"), F.lit(1).alias("left")),
    )
    monthly = (
        staff.select("department_hk", F.inline(moves))
        .where(F.col("start") <= F.lit(last_month))
        .groupBy("department_hk", "start")
        .agg(F.sum("hired").alias("hires"), F.sum("left").alias("leavers"))
    )
    in_order = Window.partitionBy("department_hk").orderBy("start")
    last = F.coalesce(F.add_months(F.lead("start").over(in_order), -1), F.lit(last_month))
    carried = monthly.withColumns(
        {"headcount": F.sum(F.col("hires") - F.col("leavers")).over(in_order), "last": last}
    ).withColumn("month", F.explode(F.expr("sequence(start, last, interval 1 month)")))
    moved = F.col("month") == F.col("start")
    return (
        carried.where(moved | (F.col("headcount") > 0))
        .join(plans.dim_department(departments), "department_hk", "left")
        .select(
            "month",
            "department_hk",
            "department_name",
            "headcount",
            F.when(moved, F.col("hires")).otherwise(0).alias("hires"),
            F.when(moved, F.col("leavers")).otherwise(0).alias("leavers"),
        )
    )


def employee_monthly_work_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days attended, hours, leave and distinct jobs per employee and month."""
    fact = fact_employee_work(spark, source_dir)
    return fact.groupBy("employee_hk", month_start("work_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("hours_worked").alias("hours_worked"),
        F.sum("leave_hours").alias("leave_hours"),
        F.countDistinct("job_hk").alias("jobs"),
    )


def payroll_totals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll totals per pay period and currency after corrections are applied."""
    latest = plans.payroll_latest(read(spark, source_dir, "payroll_transactions"))
    return latest.groupBy("pay_period_end", "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("gross_pay").alias("gross_pay"),
        F.sum("tax_amount").alias("tax_amount"),
        F.sum("net_pay").alias("net_pay"),
    )


# Relative standard deviation asked of the distinct-count sketch. At 1% the
# HyperLogLog++ sketch has 2^14 registers per group, exact in practice for
# small days and well inside a 6% error on large ones.
DISTINCT_RSD = 0.01


def labour_cost_by_department_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross pay, hours worked by those paid, and cost per hour, per month, department and currency.

    Pay and attendance are each reduced to one row per employee and month (and
    currency) before they meet, so a busy account is no hot key in the join and
    nobody's hours count twice in a group.
    """
    departments = read(spark, source_dir, "departments")
    paid = (
        plans.payroll_latest(read(spark, source_dir, "payroll_transactions"))
        .groupBy("employee_id", month_start("pay_period_end").alias("month"), "currency")
        .agg(F.sum("gross_pay").alias("gross_pay"))
    )
    worked = (
        attendance_days(read(spark, source_dir, "attendance"))
        .groupBy("employee_id", month_start("work_date").alias("month"))
        .agg(F.sum("hours_worked").alias("hours_worked"))
    )
    staff = (
        department_keys(read(spark, source_dir, "employees"), departments)
        .groupBy("employee_id")
        .agg(F.max("department_hk").alias("department_hk"))
    )
    hours = F.col("hours_worked").cast("double")
    return (
        paid.join(worked, ["employee_id", "month"], "left")
        .join(staff, "employee_id", "left")
        .groupBy("month", "department_hk", "currency")
        .agg(
            F.count_distinct("employee_id").alias("employees"),
            F.sum("gross_pay").cast("decimal(22,2)").alias("gross_pay"),
            F.sum("hours_worked").cast("decimal(20,2)").alias("hours_worked"),
        )
        .join(plans.dim_department(departments), "department_hk", "left")
        .select(
            "month",
            "department_hk",
            "currency",
            "department_name",
            "employees",
            "gross_pay",
            "hours_worked",
            F.when(hours != 0, F.col("gross_pay").cast("double") / hours).alias("cost_per_hour"),
        )
    )


def approx_distinct_employees_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rows and approximate distinct employees per attended day (mergeable sketch)."""
    att = read(spark, source_dir, "attendance").select(F.to_date("work_date").alias("day"), "employee_id")
    return (
        att.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("employee_id", DISTINCT_RSD).cast("double").alias("employees_estimate"),
        )
    )


# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_hours_quantiles_by_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of daily hours per job."""
    fact = fact_employee_work(spark, source_dir)
    hours = F.col("hours_worked").cast("double")
    return fact.groupBy("job_hk").agg(
        F.count(F.lit(1)).alias("employee_days"),
        F.count("hours_worked").alias("n"),
        F.percentile_approx(hours, 0.5, QUANTILE_ACCURACY).alias("p50"),
        F.percentile_approx(hours, 0.95, QUANTILE_ACCURACY).alias("p95"),
    ).select("job_hk", "employee_days", "p50", "p95")
