"""Loads into Parquet tables of the session catalog.

Parquet tables have no MERGE, and Spark refuses to overwrite a table it is
reading. A Type 1 upsert therefore computes the merged rows, writes them to
a fresh folder and then points the table at it with ``ALTER TABLE ... SET
LOCATION``. Until that last statement the table still shows its previous
version in full, so a failure part-way never exposes a partial table, and
running the load again from the start is safe. Appends go through Spark's
commit protocol, which publishes a job's files only when the job commits.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.dedup import keep_first
from dimloom.sinks.catalog import folder_name, new_location, switch_table, table_location


def replace_table(spark: SparkSession, table: str, df: DataFrame, root: str, rows_per_file: int | None = None) -> str:
    """Write ``df`` to a new folder under ``root`` and switch ``table`` to it; return the folder."""
    target_cols = spark.table(table).columns
    location = new_location(root, folder_name(table))
    writer = df.select(*target_cols).write.mode("errorifexists")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(location)
    switch_table(spark, table, location, root)
    return location


def _merge(target: DataFrame, batch: DataFrame, keys: Sequence[str]):
    """Full outer join of stored rows and batch on the keys (NULL-safe).

    Returns the joined rows, the metric aggregates (inserted, updated,
    unchanged_in_batch, untouched) and the merged columns (batch values
    where the key is in the batch, stored values elsewhere).
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in cols], F.lit(True).alias("__t"))
    b = batch.select(*[F.col(c).alias(f"__b_{c}") for c in cols], F.lit(True).alias("__b"))
    on = None
    for k in keys:
        c = F.col(f"__t_{k}").eqNullSafe(F.col(f"__b_{k}"))
        on = c if on is None else on & c
    joined = t.join(b, on, "full_outer")
    in_t = F.col("__t").isNotNull()
    in_b = F.col("__b").isNotNull()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"__t_{c}").eqNullSafe(F.col(f"__b_{c}"))
    metrics = [
        F.count_if(in_b & ~in_t).alias("inserted"),
        F.count_if(in_b & in_t & ~same).alias("updated"),
        F.count_if(in_b & in_t & same).alias("unchanged_in_batch"),
        F.count_if(in_t & ~in_b).alias("untouched"),
    ]
    merged = [F.when(in_b, F.col(f"__b_{c}")).otherwise(F.col(f"__t_{c}")).alias(c) for c in cols]
    return joined, metrics, merged


def merge_metrics(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What a key upsert of ``batch`` (one row per key) into ``target`` does, as one row.

    ``inserted``: batch keys absent from the target; ``updated``: present
    keys whose row differs in any column (NULLs equal to NULLs);
    ``unchanged_in_batch``: present keys with identical rows; ``untouched``:
    target keys absent from the batch; ``rows_after``: their sum. One full
    outer join on the keys, one aggregation.
    """
    joined, metrics, _ = _merge(target, batch.select(*target.columns), keys)
    out = joined.agg(*metrics)
    return out.withColumn(
        "rows_after", F.col("inserted") + F.col("updated") + F.col("unchanged_in_batch") + F.col("untouched")
    )


def upsert_table(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    root: str,
    order: Sequence[Column] | None = None,
) -> dict[str, int]:
    """Type 1 upsert: overwrite rows whose key is in the batch, insert new keys, keep the rest.

    Keys match NULL-safely and the batch is first reduced to one row per key
    (``order`` picks it; by default the greatest row). All non-key columns
    are overwritten, NULLs included; nothing is deleted.

    One pass: a full outer join of the stored rows and the batch on the
    keys yields the merged table, which is written to a new folder while an
    observation counts inserted, updated, unchanged and untouched keys. The
    table is switched to the new folder only when a key was inserted or
    updated; otherwise the folder written in this call is removed, so a
    replay leaves the table exactly as it was. Returns the merge metrics.
    """
    target = spark.table(table)
    batch = keep_first(batch.select(*target.columns), list(keys), order)
    joined, metric_cols, merged_cols = _merge(target, batch, keys)
    observation = Observation(f"upsert_{uuid.uuid4().hex[:8]}")
    merged = joined.observe(observation, *metric_cols).select(*merged_cols)
    location = new_location(root, folder_name(table))
    merged.write.mode("errorifexists").parquet(location)
    metrics = {k: int(v) for k, v in observation.get.items()}
    metrics["rows_after"] = metrics["inserted"] + metrics["updated"] + metrics["unchanged_in_batch"] + metrics["untouched"]
    if metrics["inserted"] == 0 and metrics["updated"] == 0:
        remove_own_folder(spark, location)
        return metrics
    switch_table(spark, table, location, root)
    return metrics


def remove_own_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder that the same run has written and no table points to."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def append_table(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append rows to ``table``, matching columns by name."""
    df.select(*spark.table(table).columns).write.insertInto(table)


def append_new_keys(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    grain: Sequence[str],
    order: Sequence[Column] | None = None,
    stored_where: Column | None = None,
) -> dict[str, int]:
    """Append the batch's rows whose grain is not stored yet (NULL-safe); the first load wins.

    The batch is reduced to one row per grain (``order`` picks it; by default the
    greatest row), so a replay adds nothing. Batch and stored grains are grouped
    together, so rows are shuffled once and neither side is broadcast.
    Only the grain columns of the stored table are read. ``stored_where``
    narrows that read when every batch row is known to satisfy it (for
    example ``work_date >= bound`` for a trailing-days batch), so Parquet
    statistics can skip older files. Returns the grains appended and the
    grains skipped as already stored, counted during the write.
    """
    stored = spark.table(table)
    columns, grain = stored.columns, list(grain)
    batch = batch.select(*columns)
    if order is not None:
        batch = keep_first(batch, grain, order)
    row = F.struct(F.lit(True).alias("__new"), *[c for c in columns if c not in grain])
    offered = batch.select(*grain, row.alias("__row"), F.lit(False).alias("__stored"))
    stored_keys = (stored if stored_where is None else stored.where(stored_where)).select(
        *grain, F.lit(None).cast(offered.schema["__row"].dataType).alias("__row"), F.lit(True).alias("__stored")
    )
    observed = Observation(f"append_{uuid.uuid4().hex[:8]}")
    grains = (
        offered.union(stored_keys)
        .groupBy(*grain)
        .agg(F.max("__row").alias("__row"), F.max("__stored").alias("__stored"))
        .where("__row is not null")
        .observe(observed, F.count_if(~F.col("__stored")).alias("appended"), F.count_if("__stored").alias("skipped"))
    )
    append_table(spark, table, grains.where(~F.col("__stored")).select(*grain, "__row.*"))
    return {name: int(n) for name, n in observed.get.items()}


def compact_table(
    spark: SparkSession, table: str, root: str, rows_per_file: int = 1_000_000, cluster_by: str | None = None
) -> str:
    """Rewrite ``table`` into files of at most ``rows_per_file`` rows, at most twice as many as its rows need.

    The row count comes from Parquet footers. Rows are spread round-robin over
    ``ceil(rows / rows_per_file)`` tasks, and ``maxRecordsPerFile`` caps every
    file. The rows are unchanged; the table switches to the new files in one
    catalog statement.

    With ``cluster_by`` the files follow each other by that column, NULLs first,
    so a read of trailing days skips all files but the newest. Two files share at
    most one value. A hash of the row breaks ties between ranges, so that a value
    with very many rows fills several tasks.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    current = spark.table(table)
    tasks = max(1, math.ceil(current.count() / rows_per_file))
    if cluster_by is None:
        dealt = current.repartition(tasks)
    else:
        tie = F.xxhash64(*current.columns)
        dealt = current.repartitionByRange(tasks, F.col(cluster_by), tie).sortWithinPartitions(cluster_by)
    return replace_table(spark, table, dealt, root, rows_per_file=rows_per_file)


def file_sizes(spark: SparkSession, table: str) -> DataFrame:
    """One row for ``table``: ``row_count``, ``file_count`` and ``largest_file``, the most rows in one file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_location(spark, table))
    rows = spark.table(table).groupBy("_metadata.file_path").agg(F.count(F.lit(1)).alias("n"))
    totals = rows.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.coalesce(F.max("n"), F.lit(0)).alias("largest_file")
    )
    # both sides are a single row of totals
    counted = files.agg(F.count("path").alias("file_count"))
    return totals.join(counted, F.lit(True)).select("row_count", "file_count", "largest_file")
