"""The work fact's options never change its rows."""

from dimloom import plans
from dimloom.sources import read_source
from oracle import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_salted_asof_gives_the_same_fact(spark):
    folder = data_dir("odd")
    src = {n: read_source(spark, folder, n) for n in ("attendance", "employees", "leave_records", "job_history", "jobs")}
    args = (src["attendance"], src["employees"], src["leave_records"], src["job_history"], src["jobs"])
    plain = plans.fact_employee_work(*args)
    assert rows(plans.fact_employee_work(*args, salt_buckets=4)) == rows(plain)


def test_hash_grain_keeps_every_known_natural_row(spark):
    folder = data_dir("odd")
    src = {n: read_source(spark, folder, n) for n in ("attendance", "employees", "leave_records", "job_history", "jobs")}
    args = (src["attendance"], src["employees"], src["leave_records"], src["job_history"], src["jobs"])
    hashed = set(rows(plans.fact_employee_work(*args)))
    natural = plans.fact_employee_work(*args, grain="natural").where("employee_hk IS NOT NULL").drop("employee_id")
    assert set(rows(natural)) <= hashed


def test_leave_without_hours_adds_no_leave(spark):
    folder = data_dir("odd")
    src = {n: read_source(spark, folder, n) for n in ("attendance", "employees", "leave_records")}
    bare = plans.fact_employee_work(src["attendance"], src["employees"], src["leave_records"].drop("leave_hours"))
    assert rows(bare) == rows(plans.fact_employee_work(src["attendance"], src["employees"]))


def test_leave_is_not_broadcast(spark, test_data_dir):
    from dimloom.jobs.warehouse import fact_employee_work

    plan = fact_employee_work(spark, f"{test_data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [employee_id" not in plan
