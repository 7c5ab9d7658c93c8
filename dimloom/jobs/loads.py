"""Jobs that store the warehouse: upserts, appends, compaction and whole refreshes.

Each run stores its tables in a new catalog namespace whose files live in
a new folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom import plans
from dimloom.functions import wall_clock
from dimloom.jobs._io import read
from dimloom.jobs.sources import DEFAULT_RUN_DATE, fact_key_filters, source_filters
from dimloom.operators.audit import overwritten_values
from dimloom.plans import model
from dimloom.plans.refresh import load_targets, provision, refresh_warehouse
from dimloom.plans.warehouse import DIMENSIONS, FACTS, TARGET_KEYS, WAREHOUSE_SCHEMAS
from dimloom.session import run_database, run_folder
from dimloom.sinks import append_new_keys, append_table, create_target_tables, ensure_database, qualified, upsert_table
from dimloom.sinks.writes import merge_metrics
from dimloom.sources import read_sources

EMPLOYEE_CHANGE_CUTOFF = dt.datetime(2024, 3, 1)
OVERWRITE_CUTS = (dt.datetime(2024, 3, 1), dt.datetime(2024, 5, 1))
LOAD_CUTOFF = dt.datetime(2024, 4, 1)


def _namespace(spark: SparkSession, job: str) -> tuple[str, str]:
    """A new namespace and folder for one run of ``job``."""
    root = run_folder(spark, job)
    database = run_database(job)
    ensure_database(spark, database, f"{root}/{database}.db")
    return database, root


def employee_snapshots(spark: SparkSession, source_dir: str, cutoff: dt.datetime = EMPLOYEE_CHANGE_CUTOFF):
    """(stored dimension as of ``cutoff``, batch of employees changed since) as DataFrames."""
    employees = read(spark, source_dir, "employees")
    personal = read(spark, source_dir, "employee_personal")
    contact = read(spark, source_dir, "employee_contact")
    before = F.col("updated_at") < wall_clock(cutoff)
    target = plans.dim_employee(employees, personal.where(before), contact.where(before))
    return target, employee_batch(employees, personal, contact, cutoff)


def employee_batch(
    employees: DataFrame, personal: DataFrame, contact: DataFrame, since: dt.datetime, until: dt.datetime | None = None
) -> DataFrame:
    """The dimension rows, as of ``until``, of the employees with details or a contact updated from ``since`` on."""
    if until is not None:
        seen = F.col("updated_at") < wall_clock(until)
        personal, contact = personal.where(seen), contact.where(seen)
    updated = personal.select("employee_id", "updated_at").unionByName(contact.select("employee_id", "updated_at"))
    changed = updated.where(F.col("updated_at") >= wall_clock(since)).select("employee_id").distinct()
    return plans.dim_employee(employees, personal, contact).join(changed, "employee_id", "left_semi")


def dim_employee_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 upsert of changed employees into the stored employee dimension."""
    database, root = _namespace(spark, "dim_employee_upsert")
    create_target_tables(spark, database, {"dim_employee": WAREHOUSE_SCHEMAS["dim_employee"]}, root)
    table = qualified(database, "dim_employee")
    target, batch = employee_snapshots(spark, source_dir)
    upsert_table(spark, table, target, TARGET_KEYS["dim_employee"], root)
    upsert_table(spark, table, batch, TARGET_KEYS["dim_employee"], root)
    return spark.table(table)


def dim_employee_overwrites(
    spark: SparkSession, source_dir: str, cuts: tuple[dt.datetime, ...] = OVERWRITE_CUTS
) -> DataFrame:
    """What Type 1 upserts of the employee dimension overwrote: old and new value per load, employee and column.

    The dimension is stored as of the first cut; each cut then loads the
    employees updated until the next one. Values are written to an audit table
    before the load overwrites them, so a replayed load adds nothing.
    """
    database, root = _namespace(spark, "dim_employee_overwrites")
    audit_columns = {"load_cut": "date", "employee_hk": "string"} | dict.fromkeys(
        ("column_name", "old_value", "new_value"), "string"
    )
    create_target_tables(
        spark, database, {"dim_employee": WAREHOUSE_SCHEMAS["dim_employee"], "overwrites": audit_columns}, root
    )
    table, audit = qualified(database, "dim_employee"), qualified(database, "overwrites")
    employees, personal, contact = (
        read(spark, source_dir, name) for name in ("employees", "employee_personal", "employee_contact")
    )
    first, _ = employee_snapshots(spark, source_dir, cuts[0])
    upsert_table(spark, table, first, TARGET_KEYS["dim_employee"], root)
    for since, until in zip(cuts, [*cuts[1:], None]):
        batch = employee_batch(employees, personal, contact, since, until)
        changes = overwritten_values(spark.table(table), batch, "employee_hk")
        append_table(spark, audit, changes.withColumn("load_cut", F.lit(since.date())))
        upsert_table(spark, table, batch, TARGET_KEYS["dim_employee"], root)
    return spark.table(audit)


def dim_employee_merge_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys inserted, updated, unchanged and untouched by the employee upsert."""
    target, batch = employee_snapshots(spark, source_dir)
    return merge_metrics(target, batch, TARGET_KEYS["dim_employee"])


def _payroll_table(spark: SparkSession, job: str) -> tuple[str, str]:
    database, root = _namespace(spark, job)
    create_target_tables(spark, database, {"fact_payroll": WAREHOUSE_SCHEMAS["fact_payroll"]}, root)
    return qualified(database, "fact_payroll"), root


def fact_payroll_append_dedup(spark: SparkSession, source_dir: str, cutoff: dt.datetime = LOAD_CUTOFF) -> DataFrame:
    """Append the payroll fact twice over growing input, skipping payroll ids already stored."""
    table, _ = _payroll_table(spark, "fact_payroll_append_dedup")
    pay = read(spark, source_dir, "payroll_transactions")
    first = plans.fact_payroll(pay.where(F.col("loaded_at") < wall_clock(cutoff)))
    append_new_keys(spark, table, first, TARGET_KEYS["fact_payroll"])
    append_new_keys(spark, table, plans.fact_payroll(pay), TARGET_KEYS["fact_payroll"])
    return spark.table(table)


def fact_payroll_append_plain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the same payroll fact batch twice with no duplicate check."""
    table, _ = _payroll_table(spark, "fact_payroll_append_plain")
    batch = plans.fact_payroll(read(spark, source_dir, "payroll_transactions"))
    append_table(spark, table, batch)
    append_table(spark, table, batch)
    return spark.table(table)


def _counts(audit: DataFrame) -> DataFrame:
    """Rows of each source read and each target loaded."""
    return audit.where(F.col("status").isin("read", "incomplete", "loaded")).select("table_name", "row_count")


def warehouse_full_refresh(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The nightly job into empty targets: rows per filtered source and per stored target."""
    root = run_folder(spark, "warehouse")
    audit = refresh_warehouse(
        spark,
        source_dir,
        run_database("warehouse"),
        root,
        filters=source_filters(run_date),
        fact_key_filters=fact_key_filters(run_date),
    )
    return _counts(audit)


def warehouse_refresh_degraded(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refresh when only employees, personal, contact and attendance exist."""
    root = run_folder(spark, "warehouse_degraded")
    present = ("employees", "employee_personal", "employee_contact", "attendance")
    return _counts(refresh_warehouse(spark, source_dir, run_database("warehouse_degraded"), root, source_names=present))


def incremental_filters(cutoff: dt.datetime = LOAD_CUTOFF) -> dict:
    """Sources as they stood at ``cutoff``: landed rows of the three growing sources."""
    landed = F.col("loaded_at") < wall_clock(cutoff)
    return {"attendance": landed, "leave_records": landed, "payroll_transactions": landed}


def warehouse_incremental_refresh(spark: SparkSession, source_dir: str, cutoff: dt.datetime = LOAD_CUTOFF) -> DataFrame:
    """Two refreshes over growing sources; rows stored in each target after the second."""
    root = run_folder(spark, "warehouse_incremental")
    database = run_database("warehouse_incremental")
    refresh_warehouse(spark, source_dir, database, root, filters=incremental_filters(cutoff), report_sources=False)
    return _counts(refresh_warehouse(spark, source_dir, database, root, report_sources=False))


def warehouse_load_metrics(spark: SparkSession, source_dir: str, cutoff: dt.datetime = LOAD_CUTOFF) -> DataFrame:
    """What the second of two refreshes over growing sources did to each target.

    Run 1 sees the rows landed before ``cutoff``, run 2 everything. Per
    target: keys inserted (fact rows appended), keys updated, keys offered
    again unchanged (fact grains skipped as already stored), and rows stored
    afterwards.
    """
    root = run_folder(spark, "warehouse_metrics")
    database = run_database("warehouse_metrics")
    refresh_warehouse(spark, source_dir, database, root, filters=incremental_filters(cutoff), report_sources=False)
    audit = refresh_warehouse(spark, source_dir, database, root, report_sources=False)
    return audit.select(
        "table_name", "inserted", "updated", "unchanged", F.col("row_count").alias("rows_after")
    )


def build_from_model(spark: SparkSession, source_dir: str, target: str = "fact_payroll") -> DataFrame:
    """Build one warehouse target from the shipped column-mapping model."""
    mappings = model.read_model()
    names = {row.source_table for row in mappings if row.target_table == target}
    return model.build_from_model(mappings, {name: read(spark, source_dir, name) for name in names}, target)


def warehouse_from_model(
    spark: SparkSession, source_dir: str, mappings: list[model.ColumnMapping] | None = None
) -> DataFrame:
    """Build and store all seven targets from the column mappings alone; returns the stored work fact."""
    root, database = run_folder(spark, "warehouse_from_model"), run_database("warehouse_from_model")
    provision(spark, database, root)
    built = model.build_warehouse(mappings or model.read_model(), read_sources(spark, source_dir))
    dims, facts = ({n: df for n, df in built.items() if n in names} for names in (DIMENSIONS, FACTS))
    load_targets(spark, database, root, dims, facts)
    return spark.table(qualified(database, "fact_employee_work"))
