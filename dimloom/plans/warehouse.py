"""The HR warehouse: five dimensions and two facts built from raw sources.

Builders are lazy: they take DataFrames, return DataFrames, run no action
and change no setting. Optional sources may be ``None``; the affected
target degrades (NULL attributes, zero leave, NULL job key) or is skipped
by :func:`build_dimensions` / :func:`build_facts`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions import (
    cast_date,
    cast_decimal,
    clean_initcap,
    clean_lower,
    clean_trim,
    clean_trim_upper,
    clean_upper,
    date_key,
    hash_key,
    net_amount,
    parse_decimal_text,
)
from dimloom.operators.asof import attach_latest_in_effect, join_asof_latest
from dimloom.operators.history import merge_changes
from dimloom.operators.joins import join_hash_expression
from dimloom.sources.tables import SOURCE_COLUMNS, empty_source, fill_missing_columns

# Column names and types of the seven targets.
WAREHOUSE_SCHEMAS: dict[str, dict[str, str]] = {
    "dim_employee": {
        "employee_hk": "string",
        "employee_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "birth_date": "date",
        "email": "string",
    },
    "dim_department": {"department_hk": "string", "department_name": "string"},
    "dim_job": {"job_hk": "string", "job_title": "string"},
    "dim_location": {"location_hk": "string", "city": "string"},
    "dim_date": {"date_key": "int", "date_value": "date"},
    "fact_employee_work": {
        "work_date": "date",
        "employee_hk": "string",
        "job_hk": "string",
        "hours_worked": "decimal(10,2)",
        "leave_hours": "decimal(10,2)",
    },
    "fact_payroll": {
        "payroll_fact_hk": "string",
        "payroll_id": "bigint",
        "gross_pay": "decimal(12,2)",
        "tax_amount": "decimal(12,2)",
        "net_pay": "decimal(12,2)",
    },
}

# Load keys: dimensions are upserted on them, facts appended skipping them.
TARGET_KEYS: dict[str, tuple[str, ...]] = {
    "dim_employee": ("employee_hk",),
    "dim_department": ("department_hk",),
    "dim_job": ("job_hk",),
    "dim_location": ("location_hk",),
    "dim_date": ("date_key",),
    "fact_employee_work": ("employee_hk", "work_date"),
    "fact_payroll": ("payroll_fact_hk",),
}

# The source whose rows each target is made of; without it, or without a column of it, the target can't be built.
TARGET_SOURCES: dict[str, str] = {
    "dim_employee": "employees",
    "dim_department": "departments",
    "dim_job": "jobs",
    "dim_location": "office_locations",
    "dim_date": "attendance",
    "fact_employee_work": "attendance",
    "fact_payroll": "payroll_transactions",
}

DIMENSIONS = ("dim_employee", "dim_department", "dim_job", "dim_location", "dim_date")
FACTS = ("fact_employee_work", "fact_payroll")


def _date_of(df: DataFrame, name: str):
    return cast_date(F.col(name), df.schema[name].dataType)


# ---------------------------------------------------------------- dimensions


def dim_employee(
    employees: DataFrame,
    personal: DataFrame | None = None,
    contact: DataFrame | None = None,
) -> DataFrame:
    """One row per employee id with cleansed personal and contact fields.

    Names lose outer spaces only, gender is upper-cased, birth dates parse
    strictly, email is lower-cased. When an employee has several personal or
    contact rows, the greatest whole combination by (first_name, last_name,
    gender, birth_date, email), descending with NULLs last, is kept. That
    combination is the greatest personal tuple with the greatest email, so
    each side is reduced per employee on its own and no cross product is
    formed. Rows of ids unknown to ``employees`` are dropped by the joins.
    """
    ids = employees.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    spark = employees.sparkSession
    if personal is None:
        personal = empty_source(spark, "employee_personal")
    if contact is None:
        contact = empty_source(spark, "employee_contact")
    person = personal.select(
        "employee_id",
        F.struct(
            clean_trim("first_name").alias("first_name"),
            clean_trim("last_name").alias("last_name"),
            clean_upper("gender").alias("gender"),
            cast_date(F.col("birth_date"), personal.schema["birth_date"].dataType).alias("birth_date"),
        ).alias("p"),
    ).groupBy("employee_id").agg(F.max("p").alias("p"))
    mail = contact.select("employee_id", clean_lower("email").alias("email")).groupBy("employee_id").agg(
        F.max("email").alias("email")
    )
    return ids.join(person, "employee_id", "left").join(mail, "employee_id", "left").select(
        hash_key("employee_id").alias("employee_hk"),
        F.col("employee_id").cast("bigint").alias("employee_id"),
        F.col("p.first_name").alias("first_name"),
        F.col("p.last_name").alias("last_name"),
        F.col("p.gender").alias("gender"),
        F.col("p.birth_date").alias("birth_date"),
        F.col("email"),
    )


def dim_employee_history(employees: DataFrame, personal: DataFrame, contact: DataFrame) -> DataFrame:
    """The employee dimension with history (Type 2): a row per version, with the time it was valid.

    Values are cleansed as in :func:`dim_employee`. A version holds the latest
    personal details and the latest email so far and ends, exclusively, where
    the next one starts. Employees without any such row have one version of
    NULLs; rows of ids unknown to ``employees`` are dropped.
    """
    details = personal.select(
        "employee_id",
        "updated_at",
        clean_trim("first_name").alias("first_name"),
        clean_trim("last_name").alias("last_name"),
        clean_upper("gender").alias("gender"),
        _date_of(personal, "birth_date").alias("birth_date"),
    )
    emails = contact.select("employee_id", "updated_at", clean_lower("email").alias("email"))
    streams = {"details": (details, ["first_name", "last_name", "gender", "birth_date"]), "address": (emails, ["email"])}
    versions = merge_changes(streams, "employee_id", "updated_at")
    return employee_keys(employees).join(versions, "employee_id", "left").select(
        "employee_hk",
        F.col("employee_id").cast("bigint").alias("employee_id"),
        *["first_name", "last_name", "gender", "birth_date", "email", "valid_from", "valid_to"],
    )


def _lookup_dimension(df: DataFrame, key: str, value, hk_name: str, value_name: str) -> DataFrame:
    """Hash key and one cleansed value per natural key: the greatest, NULLs last."""
    return (
        df.select(key, value.alias(value_name))
        .groupBy(key)
        .agg(F.max(value_name).alias(value_name))
        .select(hash_key(key).alias(hk_name), value_name)
    )


def dim_department(departments: DataFrame) -> DataFrame:
    """Department hash key and trimmed name, one row per department id."""
    return _lookup_dimension(
        departments, "department_id", clean_trim("department_name"), "department_hk", "department_name"
    )


def dim_job(jobs: DataFrame) -> DataFrame:
    """Job hash key and trimmed title, one row per job id."""
    return _lookup_dimension(jobs, "job_id", clean_trim("job_title"), "job_hk", "job_title")


def dim_location(office_locations: DataFrame) -> DataFrame:
    """Location hash key and title-cased city, one row per location id."""
    return _lookup_dimension(office_locations, "location_id", clean_initcap("city"), "location_hk", "city")


def dim_date(attendance: DataFrame | None, spark: SparkSession | None = None) -> DataFrame:
    """The distinct calendar days seen in attendance with their yyyyMMdd key.

    Not a full calendar. A NULL work date yields one row of NULLs. Without
    attendance the dimension is empty.
    """
    if attendance is None:
        if spark is None:
            raise ValueError("an empty date dimension needs a session")
        return empty_source(spark, WAREHOUSE_SCHEMAS["dim_date"])
    days = attendance.select(_date_of(attendance, "work_date").alias("date_value")).distinct()
    return days.select(date_key("date_value").alias("date_key"), "date_value")


# ---------------------------------------------------------------- facts


def employee_keys(employees: DataFrame) -> DataFrame:
    """``employee_id -> employee_hk`` for every known employee, one row per id."""
    return (
        employees.select("employee_id")
        .where(F.col("employee_id").isNotNull())
        .distinct()
        .select("employee_id", hash_key("employee_id").alias("employee_hk"))
    )


def job_history_dates(job_history: DataFrame) -> DataFrame:
    """Job history with strictly parsed start and end dates (NULL when unreadable)."""
    end = _date_of(job_history, "end_date") if "end_date" in job_history.columns else F.lit(None).cast("date")
    return job_history.select(
        "employee_id",
        "job_id",
        _date_of(job_history, "start_date").alias("start_date"),
        end.alias("end_date"),
    )


def attendance_days(attendance: DataFrame) -> DataFrame:
    """Attendance reduced to one row per (employee_id, day) with the largest hours.

    Hours are rounded half away from zero to cents; NULL ids or days form
    their own groups. Partial aggregation collapses a busy key's rows in
    every map task before the shuffle.
    """
    return (
        attendance.select(
            "employee_id",
            _date_of(attendance, "work_date").alias("work_date"),
            cast_decimal("hours_worked", 10, 2).alias("hours_worked"),
        )
        .groupBy("employee_id", "work_date")
        .agg(F.max("hours_worked").alias("hours_worked"))
    )


def leave_days(leave_records: DataFrame) -> DataFrame:
    """Leave reduced to the largest readable hours per (employee_id, day).

    Columns that the source lacks count as NULL: without ``leave_hours`` there
    is no leave to add, and the fact is still built.
    """
    leave_records = fill_missing_columns(leave_records, SOURCE_COLUMNS["leave_records"])
    return (
        leave_records.select(
            "employee_id",
            _date_of(leave_records, "work_date").alias("work_date"),
            parse_decimal_text("leave_hours", 10, 2).alias("leave_hours"),
        )
        .where(F.col("employee_id").isNotNull() & F.col("work_date").isNotNull())
        .groupBy("employee_id", "work_date")
        .agg(F.max("leave_hours").alias("leave_hours"))
    )


def fact_employee_work(
    attendance: DataFrame,
    employees: DataFrame,
    leave_records: DataFrame | None = None,
    job_history: DataFrame | None = None,
    jobs: DataFrame | None = None,
    grain: str = "hash",
    salt_buckets: int = 1,
) -> DataFrame:
    """Per employee and attended day: hours, leave and the job held that day.

    Steps: reduce attendance and leave to one row per (employee_id, day);
    attach leave (0.00 where absent; leave without attendance is dropped);
    find the job in effect with an as-of join on the reduced days (latest
    start, then highest job id); look up the employee and job hash keys
    (NULL when unknown).

    ``grain="hash"`` keeps one row per (employee_hk, work_date): known
    employees are already unique there, while the rows of unknown employees
    (NULL hash key) collapse to one per day, keeping the largest hours and
    then the smallest employee id (see :func:`finish_work_fact`).
    ``grain="natural"`` keeps one row per (employee_id, work_date) and
    outputs ``employee_id`` too.
    """
    days = attendance_days(attendance)
    if leave_records is not None:
        # both sides are grouped by these columns already, so a broadcast would save no shuffle
        days = days.join(leave_days(leave_records).hint("merge"), ["employee_id", "work_date"], "left")
    else:
        days = days.withColumn("leave_hours", F.lit(None).cast("decimal(10,2)"))
    return finish_work_fact(days, employees, job_history, jobs, grain, salt_buckets)


def finish_work_fact(
    days: DataFrame,
    employees: DataFrame,
    job_history: DataFrame | None = None,
    jobs: DataFrame | None = None,
    grain: str = "hash",
    salt_buckets: int = 1,
) -> DataFrame:
    """Complete the work fact from attended days ``(employee_id, work_date, hours_worked, leave_hours)``.

    ``days`` holds one row per (employee_id, work_date) with the largest
    hours and the largest leave (NULL when none). The job in effect is
    attached by an as-of join straight onto the days, then employees are
    looked up and the grain is applied. Both hash keys come last: until then
    rows carry short ids, so sorting and shuffling them takes little memory.

    At the hash grain, known employees are already unique per
    (employee_hk, work_date); the rows of unknown employees (NULL hash key)
    collapse to one per day, keeping the largest hours and then the
    smallest employee id. That is one grouped ``max`` over a struct ordered
    (hours, bitwise-NOT of the id, payload), combined map-side, so the
    reduced rows are shuffled once and never split into two plans.
    """
    days = attach_employee_and_job(days, employees, job_history, salt_buckets)
    return key_work_fact(days, None if job_history is None else jobs, grain)


def attach_employee_and_job(
    days: DataFrame, employees: DataFrame, job_history: DataFrame | None = None, salt_buckets: int = 1
) -> DataFrame:
    """Add to each (employee_id, work_date) ``known_id``, NULL if the employee is unknown, and the ``job_id`` in effect."""
    # masters grow with the company, and ids compress so well that Spark takes them for small enough to broadcast
    masters = employees.select("employee_id", F.col("employee_id").alias("known_id")).dropna().distinct()
    others = [name for name in days.columns if name not in ("employee_id", "work_date")]
    # in this order the as-of join leaves its groups sorted as the grain needs them
    days = days.join(masters.hint("merge"), "employee_id", "left").select("known_id", "work_date", "employee_id", *others)
    if job_history is None:
        return days.withColumn("job_id", F.lit(None).cast("bigint"))
    hist = job_history_dates(job_history)
    if salt_buckets == 1:
        return attach_latest_in_effect(days, hist, "employee_id", "work_date", "start_date", "end_date", ["job_id"])
    return join_asof_latest(
        days,
        hist,
        fact_key="employee_id",
        dim_key="employee_id",
        asof_col="work_date",
        dim_start_col="start_date",
        dim_end_col="end_date",
        select_cols=["job_id"],
        salt_buckets=salt_buckets,
        distinct_probes=False,
    )


def key_work_fact(days: DataFrame, jobs: DataFrame | None = None, grain: str = "hash") -> DataFrame:
    """The work fact from days with their ``known_id`` and ``job_id``: one row per grain, with its hash keys."""
    days = days.withColumn("leave_hours", F.coalesce(F.col("leave_hours"), F.lit(0).cast("decimal(10,2)")))
    if grain == "hash":
        pick = F.struct("hours_worked", F.bitwise_not(F.col("employee_id")).alias("rank_id"), "job_id", "leave_hours")
        best = days.groupBy("known_id", "work_date").agg(F.max(pick).alias("__w"))
        days = best.select("known_id", "work_date", "__w.job_id", "__w.hours_worked", "__w.leave_hours")
    elif grain != "natural":
        raise ValueError(f"unknown grain {grain!r}")
    if jobs is not None:
        days = join_hash_expression(days, dim_job(jobs).select("job_hk"), "job_id", "job_hk")
    else:
        days = days.withColumn("job_hk", F.lit(None).cast("string"))
    days = days.withColumn("employee_hk", F.when(F.col("known_id").isNotNull(), hash_key("known_id")))
    cols = ["work_date", "employee_hk", "job_hk", "hours_worked", "leave_hours"]
    if grain == "natural":
        return days.select("work_date", F.col("employee_id").cast("bigint").alias("employee_id"), *cols[1:])
    return days.select(*cols)


def fact_payroll(payroll_transactions: DataFrame) -> DataFrame:
    """One row per payroll id with gross, tax and net pay rounded to cents.

    Net pay is rounded gross minus rounded tax. Of several rows of an id,
    the greatest by (gross, tax, net) after rounding is kept whole.
    """
    rounded = payroll_transactions.select(
        "payroll_id",
        F.struct(
            cast_decimal("gross_pay", 12, 2).alias("gross_pay"),
            cast_decimal("tax_amount", 12, 2).alias("tax_amount"),
            net_amount("gross_pay", "tax_amount", 12, 2).alias("net_pay"),
        ).alias("m"),
    )
    best = rounded.groupBy("payroll_id").agg(F.max("m").alias("m"))
    return best.select(
        hash_key("payroll_id").alias("payroll_fact_hk"),
        F.col("payroll_id").cast("bigint").alias("payroll_id"),
        "m.gross_pay",
        "m.tax_amount",
        "m.net_pay",
    )


def payroll_latest(payroll_transactions: DataFrame) -> DataFrame:
    """Corrections applied: per payroll id the most recently loaded row, rounded.

    Ties on ``loaded_at`` go to the greatest (gross, tax). Currency loses
    outer spaces and is upper-cased.
    """
    row = F.struct(
        F.col("loaded_at"),
        cast_decimal("gross_pay", 12, 2).alias("gross_pay"),
        cast_decimal("tax_amount", 12, 2).alias("tax_amount"),
        F.col("employee_id").cast("bigint").alias("employee_id"),
        F.col("pay_period_end"),
        clean_trim_upper("currency").alias("currency"),
    )
    best = payroll_transactions.select("payroll_id", row.alias("m")).groupBy("payroll_id").agg(F.max("m").alias("m"))
    return best.select(
        F.col("payroll_id").cast("bigint").alias("payroll_id"),
        "m.employee_id",
        "m.pay_period_end",
        "m.gross_pay",
        "m.tax_amount",
        (F.col("m.gross_pay") - F.col("m.tax_amount")).try_cast("decimal(12,2)").alias("net_pay"),
        "m.currency",
        "m.loaded_at",
    )


def payroll_by_employee(payroll_transactions: DataFrame, employees: DataFrame) -> DataFrame:
    """Corrected payroll lines keyed into the star: employee hash key and pay-period date key.

    One row per payroll id (the latest correction, amounts in cents).
    ``employee_hk`` is NULL when the employee is unknown to the master, so
    such lines stay visible instead of being dropped.
    """
    latest = payroll_latest(payroll_transactions)
    return latest.join(employee_keys(employees), "employee_id", "left").select(
        hash_key("payroll_id").alias("payroll_fact_hk"),
        "payroll_id",
        "employee_hk",
        date_key("pay_period_end").alias("period_key"),
        "gross_pay",
        "tax_amount",
        "net_pay",
        "currency",
    )


# ---------------------------------------------------------------- whole builds


def build_dimensions(sources: Mapping[str, DataFrame], spark: SparkSession | None = None) -> dict[str, DataFrame]:
    """Every dimension whose source exists; ``employees`` is required."""
    if sources.get("employees") is None:
        raise ValueError("required source 'employees' is missing")
    dims = {
        "dim_employee": dim_employee(
            sources["employees"], sources.get("employee_personal"), sources.get("employee_contact")
        )
    }
    if sources.get("departments") is not None:
        dims["dim_department"] = dim_department(sources["departments"])
    if sources.get("jobs") is not None:
        dims["dim_job"] = dim_job(sources["jobs"])
    if sources.get("office_locations") is not None:
        dims["dim_location"] = dim_location(sources["office_locations"])
    if sources.get("attendance") is not None:
        dims["dim_date"] = dim_date(sources["attendance"])
    return dims


def build_facts(sources: Mapping[str, DataFrame], salt_buckets: int = 1) -> dict[str, DataFrame]:
    """Every fact whose source exists; the work fact degrades without leave or history."""
    facts: dict[str, DataFrame] = {}
    if sources.get("attendance") is not None:
        facts["fact_employee_work"] = fact_employee_work(
            sources["attendance"],
            sources["employees"],
            sources.get("leave_records"),
            sources.get("job_history"),
            sources.get("jobs"),
            salt_buckets=salt_buckets,
        )
    if sources.get("payroll_transactions") is not None:
        facts["fact_payroll"] = fact_payroll(sources["payroll_transactions"])
    return facts
