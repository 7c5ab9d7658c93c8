"""Versions of a record whose attributes arrive as separate streams of changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_changes(
    streams: Mapping[str, tuple[DataFrame, Sequence[str]]], key: str, at: str, start: str = "valid_from", end: str = "valid_to"
) -> DataFrame:
    """One row per version: ``key``, the attributes of all ``streams``, ``start`` and ``end`` (exclusive, NULL if current).

    Each stream has ``key``, the time ``at`` of a change and its own attributes.
    At any time, the latest row of every stream so far counts; its attributes are
    NULL before the first. Of rows that share a time, the one with the greatest
    attributes (left to right, NULLs last) counts, so copies change nothing. A
    version starts where any attribute changes, NULLs being equal to each other.

    Rows are first reduced to one per key, stream and time, in every map task.
    """
    both = None
    for name, (changes, columns) in streams.items():
        own = changes.select(key, at, F.struct(*columns).alias(name)).groupBy(key, at).agg(F.max(name).alias(name))
        both = own if both is None else both.join(own, [key, at], "full_outer")
    timeline = Window.partitionBy(key).orderBy(at)
    # a struct of NULLs is a value of its own, so only times without a row of the stream are passed over
    filled = both.select(key, at, *[F.last(name, ignorenulls=True).over(timeline).alias(name) for name in streams])
    attributes = [F.col(name)[column].alias(column) for name, (_, columns) in streams.items() for column in columns]
    state = F.struct(*attributes)
    changed = F.row_number().over(timeline).eqNullSafe(1) | ~state.eqNullSafe(F.lag(state).over(timeline))
    starts = filled.withColumn("__changed", changed).where("__changed")
    return starts.select(key, *attributes, F.col(at).alias(start), F.lead(at).over(timeline).alias(end))
