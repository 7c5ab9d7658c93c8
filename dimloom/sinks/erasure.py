"""Erasing personal values from a stored table for good, while its keys stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.sinks.catalog import create_target_tables, remove_superseded, split_name, table_exists
from dimloom.sinks.writes import append_new_keys, upsert_table


def erased_keys_table(table: str) -> str:
    """The table beside ``table`` that remembers which of its keys were erased."""
    *database, name = split_name(table)
    return ".".join(f"`{part}`" for part in [*database, f"{name}_erased"])


def blank(rows: DataFrame, erased: DataFrame, key: str, keep: Sequence[str]) -> DataFrame:
    """``rows`` with every column but ``keep`` set to NULL where ``erased`` holds the row's ``key``."""
    marked = rows.join(erased.select(F.col(key).alias("__erased")).distinct(), F.col(key) == F.col("__erased"), "left")
    gone = F.col("__erased").isNotNull()
    return marked.select(*[F.col(c) if c in keep else F.when(~gone, F.col(c)).alias(c) for c in rows.columns])


def without_erased(spark: SparkSession, table: str, batch: DataFrame, key: str, keep: Sequence[str]) -> DataFrame:
    """``batch`` as it may be loaded into ``table``: values erased there stay erased."""
    names = erased_keys_table(table)
    return blank(batch, spark.table(names), key, keep) if table_exists(spark, names) else batch


def erase(spark: SparkSession, table: str, due: DataFrame, key: str, keep: Sequence[str], root: str) -> list[str]:
    """Set every column but ``keep`` to NULL in the rows of ``table`` whose ``key`` is in ``due``, and remember them.

    The keys are noted first, so a load between the steps can't bring values
    back. Older versions of the table's files are then removed as far as this
    process wrote them; the folders of older runs, which still hold the values,
    are returned for whoever looks after the storage. Erasing again changes nothing.
    """
    *database, name = split_name(table)
    kind = dict(spark.table(table).dtypes)[key]
    create_target_tables(spark, ".".join(database), {f"{name}_erased": {key: kind}}, root)
    append_new_keys(spark, erased_keys_table(table), due.select(key).where(F.col(key).isNotNull()), [key])
    stored = spark.table(table)
    erased = spark.table(erased_keys_table(table))
    upsert_table(spark, table, blank(stored.join(erased, key, "left_semi"), erased, key, keep), [key], root)
    return remove_superseded(spark, table, root)
