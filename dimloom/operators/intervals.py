"""Interval analytics on effective-dated rows, without enumerating pairs.

Both operators first aggregate rows per (key, date) with map-side
combining, so however many rows a key holds, what reaches a window is at
most one row per distinct date of that key. The window then walks the
dates in order with running sums. The work is linear, never pairwise, and
a hot key costs no more than its number of distinct dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping_pairs(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Count, per key, unordered pairs of intervals that overlap (ends inclusive).

    Rows need a start and an end that is NULL (open) or not before the
    start; every row is a separate occurrence. Two intervals fail to overlap
    exactly when one ends strictly before the other starts, and each such
    pair is counted once, from the later start. So per key the answer is
    ``n(n-1)/2 - sum over start dates d of starts(d) * ends_before(d)``,
    where ``ends_before(d)`` counts ends strictly before ``d``. Returns
    ``*keys, valid_rows, overlapping_pairs``.
    """
    keys = list(keys)
    starts = df.select(*keys, F.col(start).alias("__d"), F.lit(1).alias("__s"), F.lit(0).alias("__e"))
    ends = df.where(F.col(end).isNotNull()).select(
        *keys, F.col(end).alias("__d"), F.lit(0).alias("__s"), F.lit(1).alias("__e")
    )
    per_day = (
        starts.unionByName(ends)
        .groupBy(*keys, "__d")
        .agg(F.sum("__s").cast("bigint").alias("__s"), F.sum("__e").cast("bigint").alias("__e"))
    )
    earlier = Window.partitionBy(*keys).orderBy("__d").rowsBetween(Window.unboundedPreceding, -1)
    apart = per_day.select(
        *keys,
        F.col("__s"),
        (F.col("__s") * F.coalesce(F.sum("__e").over(earlier), F.lit(0))).alias("__apart"),
    )
    totals = apart.groupBy(*keys).agg(
        F.sum("__s").cast("bigint").alias("valid_rows"), F.sum("__apart").cast("bigint").alias("__apart")
    )
    return totals.select(
        *keys,
        "valid_rows",
        (F.col("valid_rows") * (F.col("valid_rows") - 1) / 2 - F.col("__apart")).cast("bigint").alias("overlapping_pairs"),
    )


def interval_islands(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_days: int = 1,
) -> DataFrame:
    """Merge intervals of a key that overlap or lie within ``gap_days`` of each other.

    A NULL end is open. Merging is transitive: an interval joins the
    current island when it starts no later than ``gap_days`` after the
    latest end seen so far. Intervals sharing a start always share an
    island, so rows are first reduced per (key, start) to their latest end
    (open if any is open) and row count. Returns ``*keys, tenure_start,
    tenure_end, rows_merged``; the end is NULL when any merged interval is
    open.
    """
    keys = list(keys)
    per_start = df.groupBy(*keys, F.col(start).alias("__s")).agg(
        F.max(F.col(end)).alias("__e"),
        F.max(F.col(end).isNull().cast("int")).alias("__open"),
        F.count(F.lit(1)).alias("__rows"),
    )
    order = Window.partitionBy(*keys).orderBy("__s")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = per_start.select(
        *keys,
        "__s",
        "__e",
        "__open",
        "__rows",
        F.max("__open").over(before).alias("__prev_open"),
        F.max("__e").over(before).alias("__prev_end"),
    )
    new_island = (
        F.col("__prev_open").isNull()
        | ((F.col("__prev_open") == 0) & (F.datediff(F.col("__s"), F.col("__prev_end")) > F.lit(gap_days)))
    ).cast("int")
    islands = flagged.withColumn("__new", new_island).withColumn("__island", F.sum("__new").over(upto))
    return islands.groupBy(*keys, "__island").agg(
        F.min("__s").alias("tenure_start"),
        F.when(F.max("__open") == 1, F.lit(None).cast("date")).otherwise(F.max("__e")).alias("tenure_end"),
        F.sum("__rows").cast("bigint").alias("rows_merged"),
    ).drop("__island")
