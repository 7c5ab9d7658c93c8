"""Lookup, enrichment, salted and broadcast joins.

By default the join strategy is left to Spark, which broadcasts a side
only when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
and, with adaptive execution, re-plans once the real shuffled sizes are
known. An explicit broadcast hint is only ever given behind a row-count
bound (``max_broadcast_rows``): the side is probed with
``limit(max_rows + 1).count()``, whose scan stops early, and a larger side
is joined by shuffle. Use the bound where the other side is very large or
skewed and must not be shuffled at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.keys import hash_key

# Default bound for a broadcast side, in rows. A few hundred thousand narrow
# lookup rows stay well inside a broadcast's memory budget.
DEFAULT_BROADCAST_ROWS = 500_000

_SALT = "__dimloom_salt"


def broadcast_checked(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` has at most ``max_rows`` rows (``None`` or 0: no hint)."""
    if not max_rows or max_rows <= 0:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over all of the session's shuffle partitions.

    Adaptive execution merges partitions until they reach a size in compressed
    bytes, which says little of the rows that a task then sorts or of the pairs
    that it forms. It leaves these alone, and those of a join with them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def lookup_surrogate(
    fact: DataFrame,
    dim: DataFrame,
    natural_key: str,
    hk: str,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Add a dimension's hash key by natural key; unknown keys give NULL.

    The dimension must hold one row per natural key, so no fact row is
    multiplied.
    """
    side = dim.select(natural_key, hk)
    return fact.join(broadcast_checked(side, max_broadcast_rows), natural_key, "left")


def join_enrich(
    base: DataFrame,
    sides: Sequence[DataFrame],
    key: str,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Left-join several attribute tables to ``base`` on one key.

    Repeated keys in a side multiply rows, which is the point when every
    combination is wanted before deduplication.
    """
    out = base
    for side in sides:
        out = out.join(broadcast_checked(side, max_broadcast_rows), key, "left")
    return out


def join_composite_key(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on several columns; NULL keys never match."""
    return left.join(right, list(keys), how)


def join_hash_expression(
    fact: DataFrame,
    dim: DataFrame,
    natural_key: str,
    hk: str,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Join on a computed key, ``sha256(natural_key) = hk``; unknown keys give NULL.

    The hash is computed once per fact row as a column, so the join stays a
    plain equi-join (hash or sort-merge), never a nested loop.
    """
    probe = "__dimloom_probe_hk"
    with_key = fact.withColumn(probe, hash_key(natural_key))
    side = broadcast_checked(dim, max_broadcast_rows)
    joined = with_key.join(side, with_key[probe] == side[hk], "left")
    return joined.drop(probe)


def hot_keys(df: DataFrame, on: Sequence[str], fraction: float) -> DataFrame:
    """Keys holding more than ``fraction`` of ``df``'s rows.

    There can be at most ``1 / fraction`` of them, so the result has a
    proven size bound and is safe to broadcast. The counts are combined
    map-side before the shuffle, so a hot key costs one row per task.
    """
    if not 0 < fraction < 1:
        raise ValueError("fraction must be between 0 and 1")
    total = df.count()
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") > F.lit(total * fraction)).select(*on)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_buckets: int = 8,
    hot_fraction: float | None = None,
) -> DataFrame:
    """Join that spreads hot keys of ``left`` over ``salt_buckets`` tasks.

    ``left`` is the large, skewed side: its rows get a salt from a hash of
    their own columns (repeatable on retry) and ``right`` is replicated once
    per salt. With ``hot_fraction`` only the keys holding more than that
    share of ``left``'s rows are salted and replicated; every other key
    joins as usual, so the right side is not multiplied as a whole. Rows with
    a NULL key match nothing, so they are always spread.

    The result has exactly the rows of the plain join for inner, left,
    semi and anti joins; right outer is run with the sides swapped and full
    outer is refused, since replication would repeat unmatched right rows.
    """
    on = list(on)
    how = how.lower().replace("_", "")
    if salt_buckets < 1:
        raise ValueError("salt_buckets must be at least 1")
    if how in ("full", "fullouter", "outer"):
        raise ValueError("a salted join cannot be a full outer join")
    if how in ("right", "rightouter"):
        return join_salted(right, left, on, "left", salt_buckets, hot_fraction)
    if salt_buckets == 1:
        return left.join(right, on, how)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt_buckets)).cast("int")
    all_salts = F.sequence(F.lit(0), F.lit(salt_buckets - 1))
    if hot_fraction is None:
        salted_left = left.withColumn(_SALT, spread)
        replicated = right.withColumn(_SALT, F.explode(all_salts))
    else:
        hot = hot_keys(left, on, hot_fraction).withColumn("__hot", F.lit(True))
        flagged_left = left.join(F.broadcast(hot), on, "left")
        keyless = reduce(or_, [F.col(c).isNull() for c in on])
        salted_left = flagged_left.withColumn(
            _SALT, F.when(F.col("__hot") | keyless, spread).otherwise(F.lit(0))
        ).drop("__hot")
        flagged_right = right.join(F.broadcast(hot), on, "left")
        replicated = flagged_right.withColumn(
            _SALT, F.explode(F.when(F.col("__hot"), all_salts).otherwise(F.array(F.lit(0))))
        ).drop("__hot")
    joined = salted_left.join(replicated, on + [_SALT], how)
    return joined.drop(_SALT)


def join_grid(left: DataFrame, right: DataFrame, on: Sequence[str], buckets: int = 8, hot_fraction: float = 0.01) -> DataFrame:
    """Inner join that splits keys hot on either side, or on both, over a grid of ``buckets`` x ``buckets`` tasks.

    A key is hot if it holds more than ``hot_fraction`` of a side's rows. Each of
    its left rows goes to one row of the grid and each of its right rows to one
    column, so every pair meets in exactly one cell and no task holds a whole key.
    Other keys have one cell. Cells are dealt over all shuffle partitions, as few rows
    may form very many pairs. Gives the rows of the plain join; NULL keys match nothing.
    """
    on = list(on)
    hot = hot_keys(left, on, hot_fraction).union(hot_keys(right, on, hot_fraction)).distinct().withColumn("__hot", F.lit(True))

    def placed(side: DataFrame, own: str, other: str) -> DataFrame:
        lane = F.pmod(F.xxhash64(*[F.col(c) for c in side.columns]), F.lit(buckets)).cast("int")
        lanes = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        # at most 1 / hot_fraction keys of each side are hot
        flagged = side.dropna(subset=on).join(F.broadcast(hot), on, "left")
        return flagged.withColumns({own: F.when(F.col("__hot"), lane).otherwise(0), other: F.explode(lanes)}).drop("__hot")

    cells = ["__row", "__column"]
    return placed(left, *cells).join(spread(placed(right, *reversed(cells)), *on, *cells), on + cells).drop(*cells)


def broadcast_left(
    left: DataFrame, right: DataFrame, on, how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Join that broadcasts the left input when it has at most ``max_rows`` rows.

    Only inner and right outer joins can build on the left; a larger left
    side is joined by shuffle instead.
    """
    if how.lower().replace("_", "") not in ("inner", "right", "rightouter"):
        raise ValueError("the left side can only be broadcast for inner and right outer joins")
    return broadcast_checked(left, max_rows).join(right, on, how)


def broadcast_right(
    left: DataFrame, right: DataFrame, on, how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Join that broadcasts the right input when it has at most ``max_rows`` rows.

    Only inner, left outer, semi and anti joins can build on the right; a
    larger right side is joined by shuffle instead.
    """
    if how.lower().replace("_", "") not in ("inner", "left", "leftouter", "semi", "leftsemi", "anti", "leftanti"):
        raise ValueError("the right side can only be broadcast for inner, left, semi and anti joins")
    return left.join(broadcast_checked(right, max_rows), on, how)
