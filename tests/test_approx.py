"""Sketch-based reports stay inside their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from dimloom.jobs import reports, warehouse
from oracle import data_dir


def test_distinct_employees_estimate_is_close(spark):
    folder = data_dir("sf0.01")
    got = {r.day: (r.rows, r.employees_estimate) for r in reports.approx_distinct_employees_per_day(spark, folder).collect()}
    att = spark.read.parquet(f"{folder}/attendance.parquet").select(F.to_date("work_date").alias("day"), "employee_id")
    exact = {
        r.day: (r.rows, r.n)
        for r in att.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("employee_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for day, (rows, n) in exact.items():
        est_rows, est = got[day]
        assert est_rows == rows
        assert abs(est - n) <= 2 if n <= 100 else abs(est - n) <= 0.06 * n


def test_hours_quantiles_are_near_exact_ranks(spark):
    folder = data_dir("sf0.01")
    got = {r.job_hk: r for r in reports.approx_hours_quantiles_by_job(spark, folder).collect()}
    fact = warehouse.fact_employee_work(spark, folder)
    values = {}
    for r in fact.select("job_hk", "hours_worked").collect():
        values.setdefault(r.job_hk, []).append(r.hours_worked)
    assert set(got) == set(values)
    for job, vals in values.items():
        nonnull = sorted(float(v) for v in vals if v is not None)
        row = got[job]
        assert row.employee_days == len(vals)
        n = len(nonnull)
        if n == 0:
            assert row.p50 is None and row.p95 is None
            continue
        tol = max(0, math.floor(0.01 * n))
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(nonnull) if v == value]
            assert ranks, f"{value} is not a value of the group"
            assert min(abs(r - target) for r in ranks) <= tol
