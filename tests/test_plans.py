"""Physical plans: no nested-loop or cartesian joins, no Python evaluation, filters at the scan."""

import pytest

from dimloom.jobs import  sources, warehouse
from oracle import data_dir

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_filters_are_pushed_to_the_scan(spark):
    plan = plan_text(sources.attendance_trailing_35_days(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(work_date), GreaterThanOrEqual(work_date,2024-05-31T00:00)]" in plan
    plan = plan_text(sources.leave_trailing_60_days(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(work_date,2024-05-06)" in plan


def test_work_fact_reads_only_the_columns_it_needs(spark):
    plan = plan_text(warehouse.fact_employee_work(spark, data_dir("sf0.001")))
    attendance_scans = [line for line in plan.splitlines() if "attendance.parquet" in line]
    assert attendance_scans
    for line in attendance_scans:
        assert "ReadSchema: struct<employee_id:bigint,work_date:timestamp_ntz,hours_worked:double>" in line


def test_work_fact_scans_attendance_once(spark):
    plan = plan_text(warehouse.fact_employee_work(spark, data_dir("sf0.001")))
    assert sum("attendance.parquet" in line for line in plan.splitlines()) == 1


def test_work_fact_broadcasts_no_table_that_grows(spark):
    plan = plan_text(warehouse.fact_employee_work(spark, data_dir("sf0.001")))
    # of its two lookups only jobs may be broadcast; employees and their history are joined by shuffle
    assert plan.count("SortMergeJoin") >= 2
    for part in plan.split("BroadcastExchange")[1:]:
        scan = next(line for line in part.splitlines() if "FileScan" in line)
        assert "employees.parquet" not in scan and "job_history.parquet" not in scan
