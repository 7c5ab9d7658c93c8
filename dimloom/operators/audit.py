"""Row-count audit of sources and targets as one table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name", count_col: str = "row_count") -> DataFrame:
    """One row per table with its row count, as a single union of global counts.

    All counts run as one Spark job; a Parquet count reads only row-group
    footers, so counting stored tables is cheap.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        for name, df in tables.items()
    ]
    if not parts:
        raise ValueError("nothing to audit")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overwritten_values(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """What an upsert of ``batch`` will overwrite: ``key``, ``column_name``, ``old_value``, ``new_value``.

    One row per stored key and column whose value differs, NULLs being equal to
    each other. Values are text. Keys that are new to ``stored`` give no rows.
    """
    values = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"old.{name}").cast("string").alias("old_value"),
                F.col(f"new.{name}").cast("string").alias("new_value"),
            )
            for name in stored.columns
            if name != key
        ]
    )
    both = stored.alias("old").join(batch.alias("new"), key)
    return both.select(key, F.inline(values)).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
