"""Refreshing the warehouse behind a check: a delivery with rows missing must not reach the targets."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators import audit_row_counts
from dimloom.plans.refresh import load_targets, provision, stored_counts
from dimloom.plans.warehouse import DIMENSIONS, build_dimensions, build_facts
from dimloom.sinks.writes import remove_own_folder
from dimloom.sources import require_sources

log = logging.getLogger(__name__)


def publish_checked(
    spark: SparkSession, sources: Mapping[str, DataFrame], database: str, root: str, run: int, min_share: float = 0.5
) -> DataFrame:
    """Build every target, then load them all, or none if any build has shrunk.

    A target fails if its build has fewer rows than ``min_share`` times the rows
    stored for it. The builds are written before they are counted, so what is
    loaded is what was checked, and their files are removed afterwards. A refused
    run changes no target. For runs that see whole sources: one that reads only
    the last days builds few rows by design.

    Returns the checks of all runs so far, kept in ``publish_checks`` under
    ``root``: ``run``, ``table_name``, ``rows_built``, ``failed``, ``published``
    (the same for all of a run) and ``rows_stored`` after the run.
    """
    require_sources(sources)
    provision(spark, database, root)
    folder = f"{root.rstrip('/')}/builds/{uuid.uuid4().hex}"
    builds = {}
    for name, rows in (build_dimensions(sources) | build_facts(sources)).items():
        rows.write.parquet(f"{folder}/{name}")
        builds[name] = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
    before = {row.table_name: row.row_count for row in stored_counts(spark, database, builds).collect()}
    built = {row.table_name: row.row_count for row in audit_row_counts(builds).collect()}
    failed = [name for name in builds if built[name] < min_share * before[name]]
    for name in failed:
        log.warning("run %s refused: %s has %s rows built, %s stored", run, name, built[name], before[name])
    if not failed:
        dims = {name: rows for name, rows in builds.items() if name in DIMENSIONS}
        load_targets(spark, database, root, dims, {name: rows for name, rows in builds.items() if name not in dims})
    checks = spark.createDataFrame(
        [(run, name, built[name], name in failed, not failed) for name in builds],
        "run int, table_name string, rows_built bigint, failed boolean, published boolean",
    )
    stored = stored_counts(spark, database, builds).select("table_name", F.col("row_count").alias("rows_stored"))
    kept = f"{root.rstrip('/')}/publish_checks"
    checks.join(stored, "table_name").select(*checks.columns, "rows_stored").write.mode("append").parquet(kept)
    remove_own_folder(spark, folder)
    return spark.read.parquet(kept)
