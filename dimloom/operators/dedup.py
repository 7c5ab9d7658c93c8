"""Deterministic deduplication: one whole row per key under a total order.

``dropDuplicates`` keeps an arbitrary row of each key, so two runs can load
different values. Here the caller names the order (by default the other
columns left to right, descending, NULLs last) and the first row wins.
``row_number() == 1`` lets Spark insert a partial ``WindowGroupLimit`` before
the shuffle, so each map task forwards at most one row per key and a hot key
is reduced before it is moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__dimloom_rank"


def default_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """The remaining columns left to right, descending, NULLs last."""
    key_set = set(keys)
    return [F.col(c).desc_nulls_last() for c in df.columns if c not in key_set]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """Keep the first row of each key under ``order``; NULL keys group together."""
    order = list(order) if order is not None else default_order(df, keys)
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def dedup_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key (A1); see :func:`keep_first`."""
    keys = [key] if isinstance(key, str) else list(key)
    return keep_first(df, keys, order)


def dedup_by_grain(df: DataFrame, grain: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per composite grain; NULL parts of the grain group together."""
    return keep_first(df, list(grain), order)
