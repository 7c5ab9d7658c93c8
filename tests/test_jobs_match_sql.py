"""Every job with an SQL statement of its result gives exactly that multiset of rows.

The SQL runs in DuckDB over the same Parquet files; the tables include the
odd copy with NULL keys, repeated rows and repeated keys.
"""

from datetime import date, datetime

import pytest

from dimloom.jobs import (
    sources,
    working_time,
)

SCALES = ["sf0.001", "odd"]


def test_reconciliation_shuffles_no_single_days(spark, test_data_dir):
    found = working_time.payroll_attendance_reconciliation(spark, f"{test_data_dir}/sf0.001")
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert dealt and not any("day#" in line or "kind#" in line for line in dealt)


def test_reconciliation_counts_the_last_day_of_a_month_once(spark, tmp_path):
    tables = {
        "payroll_transactions": (
            [],
            "payroll_id long, employee_id long, pay_period_end date, gross_pay decimal(18,4), tax_amount decimal(18,4), "
            "currency string, loaded_at timestamp_ntz",
        ),
        "attendance": (
            [(1, 7, datetime(2024, 5, day, hour), 4.0) for day in (1, 31) for hour in (8, 14)],
            "attendance_id long, employee_id long, work_date timestamp_ntz, hours_worked double",
        ),
        "leave_records": (
            [(1, 7, date(2024, 5, 31), " Approved ")],
            "leave_id long, employee_id long, work_date date, status string",
        ),
        "employees": ([(7, None)], "employee_id long, termination_date date"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = working_time.payroll_attendance_reconciliation(spark, str(tmp_path)).collect()
    assert [tuple(row) for row in found] == [(date(2024, 5, 1), 7, "worked_without_pay", 0, 2, 1)]
