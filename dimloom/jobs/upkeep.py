"""Jobs that keep a stored warehouse going over months: repeated runs, rebuilt periods, drift and erasure."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom import plans
from dimloom.jobs._io import read
from dimloom.jobs.loads import incremental_filters
from dimloom.jobs.sources import fact_key_filters, source_filters
from dimloom.operators.difference import table_difference
from dimloom.plans.refresh import EMPLOYEE_IDS, load_targets, provision, refresh_warehouse
from dimloom.plans.warehouse import TARGET_KEYS, WAREHOUSE_SCHEMAS
from dimloom.session import run_database, run_folder
from dimloom.sinks import append_new_keys, compact_table, file_sizes, qualified
from dimloom.sinks.catalog import forget_database, remove_superseded
from dimloom.sinks.erasure import erase
from dimloom.sinks.periods import read_months, replace_period, write_months

log = logging.getLogger(__name__)

#: The fifth of each month from February to July 2024.
RUN_DATES = tuple(dt.date(2024, month, 5) for month in range(2, 8))
WORK_FACT = WAREHOUSE_SCHEMAS["fact_employee_work"]
WORK_GRAIN = TARGET_KEYS["fact_employee_work"]
#: Targets whose files are laid out by a column that reads filter on.
CLUSTERED_BY = {"fact_employee_work": "work_date"}


def filters_on(run_date: dt.date) -> dict:
    """What a nightly run sees: rows landed before its date, and the trailing days of attendance and leave."""
    landed = incremental_filters(dt.datetime.combine(run_date, dt.time()))
    trailing = source_filters(run_date)
    return {name: landed[name] & trailing[name] if name in trailing else landed[name] for name in landed}


def warehouse_monthly_runs(
    spark: SparkSession, source_dir: str, run_dates: Sequence[dt.date] = RUN_DATES, catalog: str = "spark_catalog"
) -> DataFrame:
    """Rows stored in each target after each of several refreshes of one warehouse.

    Every run has a session of its own and a catalog without entries for the
    warehouse. It finds the stored tables again by the notes kept beside their
    files, and adds to them.
    """
    root, _ = _run_monthly(spark, source_dir, run_dates, catalog)
    return spark.read.parquet(f"{root}/load_audit").select(
        F.col("run_id").cast("date").alias("run_date"), "table_name", F.col("row_count").alias("rows_stored")
    )


def _run_monthly(spark: SparkSession, source_dir: str, run_dates: Sequence[dt.date], catalog: str) -> tuple[str, str]:
    """The folder and database of a warehouse after a refresh on each of ``run_dates``."""
    root, database = run_folder(spark, "warehouse_monthly"), f"{catalog}.{run_database('warehouse_monthly')}"
    for run_date in run_dates:
        session = spark.newSession()
        refresh_warehouse(
            session,
            source_dir,
            database,
            root,
            filters=filters_on(run_date),
            report_sources=False,
            fact_key_filters=fact_key_filters(run_date),
            run_id=run_date.isoformat(),
        )
        forget_database(session, database)
    return root, database


def maintain_warehouse(spark: SparkSession, database: str, root: str, rows_per_file: int) -> DataFrame:
    """Rewrite every target into few files, the work fact by date, and remove the copies that loads have replaced.

    No row changes. A copy that another process wrote may still be read there; it
    stays, and the log names it. Returns each target's rows and files.
    """
    sizes = []
    for name in WAREHOUSE_SCHEMAS:
        table = qualified(database, name)
        compact_table(spark, table, root, rows_per_file, CLUSTERED_BY.get(name))
        for folder in remove_superseded(spark, table, root):
            log.warning("%s: %s is superseded, but another process wrote it", name, folder)
        sizes.append(file_sizes(spark, table).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, sizes)


def warehouse_maintenance(
    spark: SparkSession, source_dir: str, rows_per_file: int = 100_000, run_dates: Sequence[dt.date] = RUN_DATES
) -> DataFrame:
    """Rows and files of each target once a warehouse loaded over several months was tidied up."""
    root, database = _run_monthly(spark, source_dir, run_dates, "spark_catalog")
    provision(spark, database, root)
    return maintain_warehouse(spark, database, root, rows_per_file)


def work_fact_backfill(
    spark: SparkSession,
    source_dir: str,
    first_day: dt.date = dt.date(2024, 2, 1),
    last_day: dt.date = dt.date(2024, 3, 31),
    loaded_before: dt.datetime = dt.datetime(2024, 4, 1),
) -> DataFrame:
    """The stored work fact after a past period was rebuilt from all rows landed since.

    The fact is first stored, in monthly partitions, from what had landed before
    ``loaded_before``.
    """
    folder = f"{run_folder(spark, 'work_fact_backfill')}/fact_employee_work"
    write_months(_work_fact(spark, source_dir, incremental_filters(loaded_before)), folder, "work_date")
    replace_period(spark, folder, _work_fact(spark, source_dir, {}), "work_date", first_day, last_day, WORK_FACT)
    return read_months(spark, folder, WORK_FACT)


def work_fact_drift(spark: SparkSession, source_dir: str, run_dates: Sequence[dt.date] = RUN_DATES) -> DataFrame:
    """Employee-days of the work fact stored by nightly runs that all rows landed by now contradict."""
    root, database = run_folder(spark, "work_fact_drift"), run_database("work_fact_drift")
    provision(spark, database, root)
    table = qualified(database, "fact_employee_work")
    for run_date in run_dates:
        batch = _work_fact(spark, source_dir, filters_on(run_date))
        bound = fact_key_filters(run_date)["fact_employee_work"]
        append_new_keys(spark, table, batch, WORK_GRAIN, stored_where=bound)
    return table_difference(spark.table(table), _work_fact(spark, source_dir, {}), WORK_GRAIN)


def _work_fact(spark: SparkSession, source_dir: str, filters: dict) -> DataFrame:
    names = ("attendance", "employees", "leave_records", "job_history", "jobs")
    return plans.fact_employee_work(*[read(spark, source_dir, name, filters.get(name)) for name in names])


def dim_employee_erasure(
    spark: SparkSession, source_dir: str, run_date: dt.date = dt.date(2024, 7, 5), retention_years: int = 5
) -> DataFrame:
    """The stored employee dimension after the details of long-gone employees were erased, and a refresh followed.

    Due are employees whose employment ended before the day ``retention_years``
    before ``run_date``. Their keys stay, so facts still find them.
    """
    root, database = run_folder(spark, "dim_employee_erasure"), run_database("dim_employee_erasure")
    provision(spark, database, root)
    table = qualified(database, "dim_employee")
    employees, personal, contact = (
        read(spark, source_dir, name) for name in ("employees", "employee_personal", "employee_contact")
    )
    current = {"dim_employee": plans.dim_employee(employees, personal, contact)}
    load_targets(spark, database, root, current, {})
    bound = F.add_months(F.lit(run_date), -12 * retention_years)
    due = plans.employee_keys(employees.where(F.col("termination_date") < bound))
    erase(spark, table, due, "employee_hk", EMPLOYEE_IDS, root)
    load_targets(spark, database, root, current, {})
    return spark.table(table)
