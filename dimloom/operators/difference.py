"""Row-level difference of two versions of a table, which can be applied as a patch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _same(left: str, right: str, columns: Sequence[str]) -> Column:
    return reduce(and_, [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in columns], F.lit(True))


def table_difference(
    stored: DataFrame, current: DataFrame, keys: Sequence[str], kind: str = "drift", old: str = "stored_", new: str = "current_"
) -> DataFrame:
    """The keys whose rows differ: ``keys``, ``kind``, and every other column as stored and as current.

    ``kind`` is ``missing`` (only in ``current``), ``extra`` (only in ``stored``)
    or ``changed``. NULLs equal NULLs. Both tables hold one row per key.
    """
    values = [c for c in current.columns if c not in keys]
    left = stored.select(*[F.col(c).alias(f"{old}{c}") for c in [*keys, *values]], F.lit(True).alias("__old"))
    right = current.select(*[F.col(c).alias(f"{new}{c}") for c in [*keys, *values]], F.lit(True).alias("__new"))
    both = left.join(right, _same(old, new, keys), "full_outer").where(
        F.col("__old").isNull() | F.col("__new").isNull() | ~_same(old, new, values)
    )
    found = F.when(F.col("__old").isNull(), "missing").when(F.col("__new").isNull(), "extra").otherwise("changed")
    present = F.col("__new").isNotNull()
    return both.select(
        *[F.when(present, F.col(f"{new}{k}")).otherwise(F.col(f"{old}{k}")).alias(k) for k in keys],
        found.alias(kind),
        *[F.col(f"{side}{c}") for c in values for side in (old, new)],
    )


def apply_difference(
    stored: DataFrame, difference: DataFrame, keys: Sequence[str], kind: str = "drift", new: str = "current_"
) -> DataFrame:
    """``stored`` with a :func:`table_difference` applied: the table that it was compared with."""
    touched = difference.select(*[F.col(k).alias(f"__{k}") for k in keys])
    kept = stored.join(touched, reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]), "left_anti")
    values = [c for c in stored.columns if c not in keys]
    fresh = difference.where(F.col(kind) != "extra").select(*keys, *[F.col(f"{new}{c}").alias(c) for c in values])
    return kept.unionByName(fresh)
