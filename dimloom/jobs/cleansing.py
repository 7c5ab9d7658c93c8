"""Row-by-row cleansing jobs: codes, emails, typed-in numbers, dates and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions import (
    clean_trim_lower,
    clean_trim_upper,
    date_key,
    hash_key_composite,
    parse_date_text,
    parse_decimal_text,
)
from dimloom.jobs._io import read


def personal_gender_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender codes trimmed of spaces and upper-cased, one row per personal row."""
    df = read(spark, source_dir, "employee_personal")
    return df.select("employee_id", "updated_at", clean_trim_upper("gender").alias("gender"))


def contact_email_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email addresses trimmed of spaces and lower-cased, one row per contact row."""
    df = read(spark, source_dir, "employee_contact")
    return df.select("employee_id", "contact_type", clean_trim_lower("email").alias("email"))


def leave_hours_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed-in leave hours read safely as decimal(10,2); bad text gives NULL."""
    df = read(spark, source_dir, "leave_records")
    return df.select(
        "leave_id",
        "employee_id",
        "work_date",
        F.col("leave_hours").alias("leave_hours_text"),
        parse_decimal_text("leave_hours", 10, 2).alias("leave_hours"),
    )


def job_history_dates_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job history dates parsed strictly, with integer yyyyMMdd keys."""
    df = read(spark, source_dir, "job_history")
    parsed = df.select(
        "employee_id",
        "job_id",
        parse_date_text("start_date").alias("start_date"),
        parse_date_text("end_date").alias("end_date"),
    )
    return parsed.withColumns({"start_key": date_key("start_date"), "end_key": date_key("end_date")})


def employee_day_hash_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composite hash key of each distinct (employee, work day) in attendance."""
    df = read(spark, source_dir, "attendance")
    days = df.select("employee_id", F.to_date("work_date").alias("work_date")).distinct()
    return days.withColumn("day_hk", hash_key_composite("employee_id", "work_date"))


def personal_latest_per_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest personal row per employee; ties go to the greatest values, NULLs last."""
    df = read(spark, source_dir, "employee_personal")
    row = F.struct("updated_at", "first_name", "last_name", "gender", "birth_date")
    best = df.select("employee_id", row.alias("m")).groupBy("employee_id").agg(F.max("m").alias("m"))
    return best.select("employee_id", "m.first_name", "m.last_name", "m.gender", "m.birth_date", "m.updated_at")
