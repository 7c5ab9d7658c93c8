"""The whole refresh: reruns change nothing, a missing master fails early, restarts converge."""

import uuid

import pytest
from pyspark.sql import functions as F

from dimloom.jobs.quality import clean_folder, split_by_rules
from dimloom.jobs.sources import fact_key_filters, source_filters
from dimloom.plans.publish import publish_checked
from dimloom.plans.refresh import refresh_warehouse
from dimloom.plans.warehouse import WAREHOUSE_SCHEMAS
from dimloom.session import run_folder
from dimloom.sinks import qualified
from dimloom.sources import HR_SOURCES, read_sources
from oracle import data_dir

RUN_DATE = "2024-07-05"


def stored(spark, database):
    return {
        t: sorted((tuple(r) for r in spark.table(qualified(database, t)).collect()), key=repr)
        for t in WAREHOUSE_SCHEMAS
    }


def test_rerun_leaves_every_target_unchanged(spark):
    import datetime as dt

    run_date = dt.date.fromisoformat(RUN_DATE)
    root, database = run_folder(spark, "refresh-test"), f"refresh_{uuid.uuid4().hex[:8]}"
    kwargs = dict(filters=source_filters(run_date), fact_key_filters=fact_key_filters(run_date))
    refresh_warehouse(spark, data_dir("sf0.001"), database, root, **kwargs)
    first = stored(spark, database)
    audit = {r.table_name: r for r in refresh_warehouse(spark, data_dir("sf0.001"), database, root, **kwargs).collect()}
    assert stored(spark, database) == first
    for target in WAREHOUSE_SCHEMAS:
        assert audit[target].inserted == 0 and audit[target].updated == 0
        assert audit[target].row_count == len(first[target])


def test_missing_employees_fails_before_writing(spark):
    root, database = run_folder(spark, "refresh-test"), f"refresh_{uuid.uuid4().hex[:8]}"
    with pytest.raises(ValueError, match="employees"):
        refresh_warehouse(spark, data_dir("sf0.001"), database, root, source_names=("attendance", "jobs"))
    assert not spark.catalog.databaseExists(database)


def test_attendance_without_its_dates_stops_only_its_targets(spark, tmp_path):
    folder = data_dir("sf0.001")
    for name in ("employees", "jobs"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(str(tmp_path / name))
    spark.read.parquet(f"{folder}/attendance.parquet").drop("work_date").write.parquet(str(tmp_path / "attendance"))
    root, database = run_folder(spark, "refresh-test"), f"refresh_{uuid.uuid4().hex[:8]}"
    # the nightly filter asks for the very column that is missing
    audit = refresh_warehouse(spark, str(tmp_path), database, root, filters=source_filters()).collect()
    found = {r.table_name: (r.status, r.cause) for r in audit}
    assert found["attendance"] == ("incomplete", "work_date") and found["leave_records"] == ("absent", None)
    assert found["dim_date"] == found["fact_employee_work"] == ("kept", "attendance")
    assert found["dim_employee"] == found["dim_job"] == ("loaded", None)


def test_restart_after_a_failed_load_converges(spark):
    root, database = run_folder(spark, "refresh-test"), f"refresh_{uuid.uuid4().hex[:8]}"
    clean_root, clean_db = run_folder(spark, "refresh-test"), f"refresh_{uuid.uuid4().hex[:8]}"

    def stop_after_dimensions(target):
        if target == "dim_date":
            raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        refresh_warehouse(spark, data_dir("sf0.001"), database, root, on_loaded=stop_after_dimensions)
    refresh_warehouse(spark, data_dir("sf0.001"), database, root)
    refresh_warehouse(spark, data_dir("sf0.001"), clean_db, clean_root)
    assert stored(spark, database) == stored(spark, clean_db)


def test_clean_and_quarantined_rows_are_the_input(spark, tmp_path):
    rows = [(1, 10.0), (2, None), (3, -1.0), (4, 8.0)]
    df = spark.createDataFrame(rows, "id long, hours double").withColumn("__known", F.col("id"))
    rules = [("null_hours", F.col("hours").isNull()), ("negative_hours", F.col("hours") < 0)]
    folder = str(tmp_path / "split")
    clean, quarantined = split_by_rules(spark, df, rules, folder)
    assert spark.read.parquet(clean_folder(folder)).columns == ["id", "hours"]
    assert sorted(map(tuple, clean.union(quarantined.drop("reason")).collect())) == rows
    assert {r["id"]: r["reason"] for r in quarantined.collect()} == {2: "null_hours", 3: "negative_hours"}


def test_refused_run_changes_no_target(spark):
    root, database = run_folder(spark, "publish-test"), f"publish_{uuid.uuid4().hex[:8]}"
    sources = read_sources(spark, data_dir("sf0.001"), HR_SOURCES)
    publish_checked(spark, sources, database, root, run=1)
    first = stored(spark, database)
    # payroll shrinks to a third while a new department arrives, which must wait as well
    short = sources["payroll_transactions"].where("payroll_id % 3 = 0")
    more = sources["departments"].unionByName(sources["departments"].limit(1).withColumn("department_id", F.lit(-1)))
    broken = sources | {"payroll_transactions": short, "departments": more}
    checks = {r.table_name: r for r in publish_checked(spark, broken, database, root, run=2).where("run = 2").collect()}
    assert stored(spark, database) == first
    assert [name for name, r in checks.items() if r.failed] == ["fact_payroll"]
    assert all(not r.published and r.rows_stored == len(first[name]) for name, r in checks.items())
    # with a lower bar the same delivery is loaded
    last = publish_checked(spark, broken, database, root, run=3, min_share=0.1)
    assert last.where("run = 3 and published").count() == last.where("run = 1").count() == len(first)
    assert len(stored(spark, database)["dim_department"]) == len(first["dim_department"]) + 1
