"""Validation jobs: split a source into a clean table and a quarantine table.

The tagged rows are written once, partitioned by outcome, so the source is
scanned a single time; the clean table and the quarantine table are the
two partitions. Clean plus quarantined rows always equal the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.jobs._io import read
from dimloom.operators import join_salted, tag_first_failure
from dimloom.session import run_folder

_OUTCOME = "outcome"


def split_by_rules(spark: SparkSession, df: DataFrame, rules, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` split by ``rules`` under ``folder``; return (clean, quarantined) as stored.

    The clean files lie in ``clean_folder(folder)`` and hold exactly the columns
    of ``df``, without helper columns named ``__...``.
    """
    tagged = tag_first_failure(df, rules).withColumn(
        _OUTCOME, F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    columns = [c for c in df.columns if not c.startswith("__")]
    written = tagged.select(*columns, _OUTCOME, F.coalesce("reason", F.lit("none")).alias("reason"))
    written.write.mode("errorifexists").partitionBy(_OUTCOME, "reason").parquet(folder)
    schema = df.select(*columns).schema
    clean = spark.read.schema(schema).parquet(clean_folder(folder)) if written_clean(spark, folder) else None
    quarantined = spark.read.schema(written.schema).parquet(folder).where(F.col(_OUTCOME) == "quarantine").drop(_OUTCOME)
    return spark.createDataFrame([], schema) if clean is None else clean, quarantined


def clean_folder(folder: str) -> str:
    """Where :func:`split_by_rules` stores the rows that break no rule."""
    return f"{folder}/{_OUTCOME}=clean/reason=none"


def written_clean(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(clean_folder(folder))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def attendance_rules(known_flag: str = "__known"):
    """Attendance checks in order; a row takes the first it breaks."""
    h = F.col("hours_worked")
    return [
        ("null_employee", F.col("employee_id").isNull()),
        ("null_work_date", F.col("work_date").isNull()),
        ("unknown_employee", F.col(known_flag).isNull()),
        ("null_hours", h.isNull()),
        ("negative_hours", h < 0),
        ("hours_over_24", h > 24),
    ]


def attendance_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined attendance rows with the first rule each breaks; clean rows stored apart."""
    att = read(spark, source_dir, "attendance")
    known = read(spark, source_dir, "employees").select("employee_id").distinct().withColumn("__known", F.lit(True))
    flagged = join_salted(att, known, ["employee_id"], "left", hot_fraction=0.01).select(*att.columns, "__known")
    _, quarantined = split_by_rules(spark, flagged, attendance_rules(), run_folder(spark, "attendance_quarantine"))
    return quarantined.select("attendance_id", "employee_id", "work_date", "hours_worked", "loaded_at", "reason")


def payroll_rules():
    """Payroll checks in order; reversals with both amounts negative pass."""
    return [
        ("null_employee", F.col("employee_id").isNull()),
        ("null_gross", F.col("gross_pay").isNull()),
        ("null_tax", F.col("tax_amount").isNull()),
        ("null_currency", F.col("currency").isNull()),
        ("tax_exceeds_gross", F.abs("tax_amount") > F.abs("gross_pay")),
    ]


def payroll_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined payroll lines with the first rule each breaks; clean lines stored apart."""
    pay = read(spark, source_dir, "payroll_transactions")
    _, quarantined = split_by_rules(spark, pay, payroll_rules(), run_folder(spark, "payroll_quarantine"))
    return quarantined.select("payroll_id", "employee_id", "gross_pay", "tax_amount", "currency", "reason")
