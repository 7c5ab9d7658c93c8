"""The whole warehouse refresh: provision, read, build, load and audit.

Dimensions are upserted on their hash keys and facts are appended skipping
grains already stored, so the refresh can be run again with the same or
growing inputs, or restarted after a failure, and the stored targets end
up as one clean run would leave them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.audit import audit_row_counts
from dimloom.plans.warehouse import (
    DIMENSIONS,
    FACTS,
    TARGET_KEYS,
    TARGET_SOURCES,
    WAREHOUSE_SCHEMAS,
    build_dimensions,
    build_facts,
)
from dimloom.sinks import append_new_keys, append_table, create_target_tables, ensure_database, qualified, upsert_table
from dimloom.sinks.erasure import without_erased
from dimloom.sources import HR_SOURCES, SOURCE_COLUMNS, read_sources, require_sources

log = logging.getLogger(__name__)

LoadHook = Callable[[str], None]

#: Columns of the employee dimension that stay when an employee's values are erased.
EMPLOYEE_IDS = ("employee_hk", "employee_id")


def provision(spark: SparkSession, database: str, root: str) -> None:
    """Create the target namespace and the seven target tables if absent."""
    ensure_database(spark, database, f"{root.rstrip('/')}/{database}.db")
    create_target_tables(spark, database, WAREHOUSE_SCHEMAS, root)


def load_targets(
    spark: SparkSession,
    database: str,
    root: str,
    dims: Mapping[str, DataFrame],
    facts: Mapping[str, DataFrame],
    on_loaded: LoadHook | None = None,
    fact_key_filters: Mapping[str, Column] | None = None,
    keys: Mapping[str, tuple[str, ...] | None] = TARGET_KEYS,
) -> dict[str, dict[str, int | None]]:
    """Load by policy; return, per target in load order, the keys inserted, updated and unchanged.

    Dimensions that declare keys are upserted on them and dimensions without
    keys are appended. Facts that declare a grain are appended skipping
    grains already stored (counted as unchanged), and facts without one are
    appended as they are. ``fact_key_filters`` may bound the stored grains
    each fact is checked against; the bound must hold for every row of that
    fact's batch.
    """
    loaded: dict[str, dict[str, int | None]] = {}
    for name in [d for d in DIMENSIONS if d in dims] + [d for d in dims if d not in DIMENSIONS]:
        table = qualified(database, name)
        if keys.get(name):
            batch = dims[name]
            if name == "dim_employee":
                batch = without_erased(spark, table, batch, "employee_hk", EMPLOYEE_IDS)
            m = upsert_table(spark, table, batch, keys[name], root)
            loaded[name] = {"inserted": m["inserted"], "updated": m["updated"], "unchanged": m["unchanged_in_batch"]}
        else:
            append_table(spark, table, dims[name])
            loaded[name] = {"inserted": None, "updated": None, "unchanged": None}
        if on_loaded:
            on_loaded(name)
    for name in [f for f in FACTS if f in facts] + [f for f in facts if f not in FACTS]:
        table = qualified(database, name)
        if keys.get(name):
            m = append_new_keys(
                spark, table, facts[name], keys[name], stored_where=(fact_key_filters or {}).get(name)
            )
            loaded[name] = {"inserted": m["appended"], "updated": 0, "unchanged": m["skipped"]}
        else:
            append_table(spark, table, facts[name])
            loaded[name] = {"inserted": None, "updated": None, "unchanged": None}
        if on_loaded:
            on_loaded(name)
    return loaded


def stored_counts(spark: SparkSession, database: str, targets: Iterable[str]) -> DataFrame:
    """Rows stored in each target, from Parquet footers."""
    return audit_row_counts({t: spark.table(qualified(database, t)) for t in targets})


def first_missing_column(name: str, source: DataFrame) -> str | None:
    """The first column that the warehouse reads from source ``name`` and that it lacks."""
    present = {c.lower() for c in source.columns}
    return next((c for c in SOURCE_COLUMNS.get(name, {}) if c not in present), None)


def read_despite_gaps(
    spark: SparkSession, location: str | None, names: Iterable[str], filters: Mapping | None
) -> dict[str, DataFrame]:
    """The sources that exist. One that lacks a needed column to filter on is read whole, for the audit only."""
    sources = {}
    for name in names:
        try:
            sources |= read_sources(spark, location, [name], filters)
        except AnalysisException as error:
            whole = read_sources(spark, location, [name])
            short = name.rsplit(".", 1)[-1]
            if error.getCondition() != "UNRESOLVED_COLUMN.WITH_SUGGESTION" or not first_missing_column(short, whole[short]):
                raise
            sources |= whole
    return sources


def refresh_warehouse(
    spark: SparkSession,
    source_location: str | None,
    database: str,
    root: str,
    filters: Mapping | None = None,
    source_names: Iterable[str] = HR_SOURCES,
    on_loaded: LoadHook | None = None,
    salt_buckets: int = 1,
    report_sources: bool = True,
    fact_key_filters: Mapping[str, Column] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run one refresh and return its audit: what was read, loaded or kept, and how many rows there are.

    Sources are read with their filters at the scan and their column names
    lower-cased. A missing ``employees`` source, or one without its id, fails the
    run before any table is created or written. Other gaps are logged, stand in
    the audit and stop only what depends on them: a target keeps its stored rows
    if the source it is made of is absent or lacks a column, and does without
    what any other source would add.

    ``status`` is ``read``, ``absent`` or ``incomplete`` for a source, ``loaded``
    or ``kept`` for a target; ``cause`` names the missing column or the source at
    fault. Loaded targets also carry the keys inserted, updated and left
    unchanged. The audit is appended to ``load_audit`` under ``root`` with
    ``run_id``, by default a new one.
    """
    sources = read_despite_gaps(spark, source_location, source_names, filters)
    require_sources(sources)
    gaps = {name: column for name, df in sources.items() if (column := first_missing_column(name, df))}
    if "employees" in gaps:
        raise ValueError(f"required source 'employees' lacks column {gaps['employees']!r}")
    absent = [name for name in HR_SOURCES if name not in sources]
    for name in absent:
        log.warning("source %s is absent", name)
    for name, column in gaps.items():
        log.warning("source %s lacks column %s", name, column)
    provision(spark, database, root)
    broken = set(gaps) & set(TARGET_SOURCES.values())
    whole = {name: df for name, df in sources.items() if name not in broken}
    dims = build_dimensions(whole)
    facts = build_facts(whole, salt_buckets=salt_buckets)
    loaded = load_targets(spark, database, root, dims, facts, on_loaded, fact_key_filters)
    parts = {}
    if report_sources:
        parts.update(sources)
    parts.update({t: spark.table(qualified(database, t)) for t in WAREHOUSE_SCHEMAS})
    notes = [(n, "incomplete" if n in gaps else "read", gaps.get(n), None, None, None) for n in sources]
    notes += [(t, "loaded", None, m["inserted"], m["updated"], m["unchanged"]) for t, m in loaded.items()]
    notes += [(t, "kept", TARGET_SOURCES[t], None, None, None) for t in WAREHOUSE_SCHEMAS if t not in loaded]
    if report_sources:
        notes += [(n, "absent", None, None, None, None) for n in absent]
    changes = spark.createDataFrame(
        [note for note in notes if report_sources or note[0] not in sources],
        "table_name string, status string, cause string, inserted bigint, updated bigint, unchanged bigint",
    )
    run_id = run_id or uuid.uuid4().hex
    audit_dir = f"{root.rstrip('/')}/load_audit"
    (
        changes.join(audit_row_counts(parts), "table_name", "left")
        .withColumn("run_id", F.lit(run_id))
        .withColumn("audited_at", F.current_timestamp())
        .write.mode("append")
        .parquet(audit_dir)
    )
    return (
        spark.read.parquet(audit_dir)
        .where(F.col("run_id") == run_id)
        .select("table_name", "row_count", "inserted", "updated", "unchanged", "status", "cause")
    )
