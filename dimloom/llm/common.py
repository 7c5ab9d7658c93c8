"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.session import run_folder

#: A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` under the shared folder and read them back, which cuts their lineage.

    Lost executors then cost a re-read, not a recomputation.
    """
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def kept_during(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """:func:`stored` rows for the jobs that run inside the block; their files are removed after it."""
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    yield rows.sparkSession.read.schema(rows.schema).parquet(folder)
    path = rows.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def word_count(text: Column) -> Column:
    """Words in ``text``; NULL counts as empty."""
    return F.size(words_of(text)).cast("long")


def shuffled(*columns: Column) -> Column:
    """A fixed pseudo-random double in [0, 1) for each row, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / float(2**53)


def slices_for(rows: int) -> int:
    """How many slices to cut ``rows`` into so that slices and rows per slice grow alike."""
    return int(math.sqrt(max(rows, 0))) + 1


def running_total(
    rows: DataFrame, keys: list[str], slice_column: str, order: list[str], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one within its key.

    A key may hold any share of the rows, so it is never ordered in one task:
    ``slice_column`` cuts each key into ordered slices, each slice is summed on
    its own, and the totals of earlier slices are added as an offset.
    ``order`` must refine the order of the slices.
    """
    cut = [*keys, slice_column]
    totals = rows.groupBy(*cut).agg(F.sum(value).alias("__total"))
    before = Window.partitionBy(*keys).orderBy(slice_column).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"__{c}") for c in cut], F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset")
    )
    within = Window.partitionBy(*cut).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in cut]
    ranked = rows.withColumn("__within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    condition = same[0]
    for part in same[1:]:
        condition = condition & part
    return (
        ranked.join(offsets, condition)
        .withColumn(name, F.col("__within") + F.col("__offset"))
        .drop("__within", "__offset", *[f"__{c}" for c in cut])
    )


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside further lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of ``text`` as an array; empty for NULL and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def hash_bitmap(hashes: DataFrame, column: str, bits: int = 27) -> np.ndarray:
    """A bitmap of ``2**bits`` slots with the slots of the given 64-bit hashes set.

    Its size is fixed, so it can be broadcast whatever the number of hashes.
    Hashes that :func:`in_bitmap` refuses are surely not among them; the few
    others that pass by chance must be sorted out by later steps.
    """
    slot = F.shiftrightunsigned(column, 64 - bits) + 1
    rows = (
        hashes.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for bucket, found in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist()):
        bitmap[bucket - 1] = np.frombuffer(found, np.uint8)
    return bitmap.reshape(-1)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``hashes`` fall in a set slot of :func:`hash_bitmap`."""
    slot = hashes.view(np.uint64) >> np.uint64(64 - (len(bitmap).bit_length() + 2))
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand texts to Python workers a few at a time, for jobs that run inside the block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def shared(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` for the jobs that run inside the block, then free the executors' copies."""
    held = spark.sparkContext.broadcast(value)
    try:
        yield held
    finally:
        held.unpersist()
