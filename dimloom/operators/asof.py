"""As-of interval join against effective-dated history.

A history row (key, start, end, payload) is in effect on day ``d`` when
``start <= d`` and ``end`` is NULL (open) or ``d <= end``. Of the rows in
effect, the latest start wins, then the payload in descending order with
NULLs last. Filtering on the interval comes *before* picking the latest,
so an older interval that is still open beats no match.

The work is done on the distinct (key, day) probes, not on every fact row:
a key with many facts on one day is probed once, and the result is joined
back on (key, day), so facts are neither added nor lost. The range join is
an equi-join on the key with the interval as an extra condition, which
keeps it off Spark's nested-loop path; the pick is a grouped ``max`` of a
struct, which combines map-side before the shuffle. A key's probes are
bounded by its number of distinct days, but its history is not: with
``salt_buckets`` greater than one, history rows are spread by a hash of
their own columns and each probe is replicated once per salt, so a key
holding a large share of the history is split over that many tasks, and
the pick merges the buckets' partial winners.

When the fact already holds one row per (key, day), as a reduced daily
fact does, :func:`attach_latest_in_effect` joins the history straight onto
it and skips the probe set and the join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "__dimloom_asof_salt"
_BEST = "__dimloom_asof_best"


def latest_in_effect(
    probes: DataFrame,
    history: DataFrame,
    key: str,
    day: str,
    start: str,
    end: str | None,
    payload: Sequence[str],
    start_alias: str | None = None,
    salt_buckets: int = 1,
    distinct_probes: bool = True,
) -> DataFrame:
    """For each (key, day) probe with a match, the winning history row.

    ``history`` must already name its key column ``key``. Returns the columns
    ``key, day, *payload`` and, if ``start_alias`` is given, the winning
    start under that name. Probes with no row in effect are absent.
    """
    pairs = probes.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull())
    if distinct_probes:
        pairs = pairs.distinct()
    end_col = F.col(end) if end is not None else F.lit(None).cast("date")
    hist = history.select(
        F.col(key).alias("__h_key"),
        F.col(start).alias("__h_start"),
        end_col.alias("__h_end"),
        *[F.col(p).alias(f"__h_{p}") for p in payload],
    ).where(F.col("__h_key").isNotNull() & F.col("__h_start").isNotNull())
    hist = hist.where(F.col("__h_end").isNull() | (F.col("__h_end") >= F.col("__h_start")))
    cond = (
        (F.col(key) == F.col("__h_key"))
        & (F.col("__h_start") <= F.col(day))
        & (F.col("__h_end").isNull() | (F.col(day) <= F.col("__h_end")))
    )
    if salt_buckets > 1:
        hist_cols = [F.col(c) for c in hist.columns]
        hist = hist.withColumn(_SALT, F.pmod(F.xxhash64(*hist_cols), F.lit(salt_buckets)).cast("int"))
        pairs = pairs.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        cond = cond & (pairs[_SALT] == hist[_SALT])
    matched = pairs.join(hist, cond, "inner")
    best = matched.groupBy(key, day).agg(
        F.max(F.struct(F.col("__h_start"), *[F.col(f"__h_{p}") for p in payload])).alias(_BEST)
    )
    cols = [F.col(key), F.col(day)] + [F.col(f"{_BEST}.__h_{p}").alias(p) for p in payload]
    if start_alias:
        cols.append(F.col(f"{_BEST}.__h_start").alias(start_alias))
    return best.select(*cols)


def join_asof_latest(
    fact: DataFrame,
    history: DataFrame,
    fact_key: str,
    dim_key: str,
    asof_col: str,
    dim_start_col: str,
    dim_end_col: str | None,
    select_cols: Sequence[str],
    start_alias: str | None = None,
    salt_buckets: int = 1,
    distinct_probes: bool = True,
) -> DataFrame:
    """Left as-of join: each fact row gets the payload in effect on its day, or NULLs.

    Fact rows with a NULL key or day, or with no history row in effect, keep
    NULL payload columns. No fact row is added or lost.
    """
    hist = history if dim_key == fact_key else history.withColumnRenamed(dim_key, fact_key)
    best = latest_in_effect(
        fact,
        hist,
        fact_key,
        asof_col,
        dim_start_col,
        dim_end_col,
        select_cols,
        start_alias=start_alias,
        salt_buckets=salt_buckets,
        distinct_probes=distinct_probes,
    )
    return fact.join(best, [fact_key, asof_col], "left")


def attach_latest_in_effect(
    fact: DataFrame,
    history: DataFrame,
    key: str,
    day: str,
    start: str,
    end: str | None,
    payload: Sequence[str],
) -> DataFrame:
    """Left as-of join for a fact that already holds one row per (key, day).

    The history is joined straight onto the fact (key equality plus the
    interval) and each fact row keeps the winning match, so no probe set is
    derived and nothing is joined back. The pick groups by all fact columns,
    which the join output is already partitioned for, so it adds no shuffle.
    Fact rows with no match keep NULL payload columns.
    """
    end_col = F.col(end) if end is not None else F.lit(None).cast("date")
    hist = history.select(
        F.col(key).alias("__h_key"),
        F.col(start).alias("__h_start"),
        end_col.alias("__h_end"),
        *[F.col(p).alias(f"__h_{p}") for p in payload],
    ).where(
        F.col("__h_key").isNotNull()
        & F.col("__h_start").isNotNull()
        & (F.col("__h_end").isNull() | (F.col("__h_end") >= F.col("__h_start")))
    )
    cond = (
        (F.col(key) == F.col("__h_key"))
        & (F.col("__h_start") <= F.col(day))
        & (F.col("__h_end").isNull() | (F.col(day) <= F.col("__h_end")))
    )
    fact_cols = fact.columns
    # both sides grow, and Spark's estimate from compressed files would have it broadcast a large history
    best = fact.join(hist.hint("merge"), cond, "left").groupBy(*fact_cols).agg(
        F.max(F.struct(F.col("__h_start"), *[F.col(f"__h_{p}") for p in payload])).alias(_BEST)
    )
    return best.select(*fact_cols, *[F.col(f"{_BEST}.__h_{p}").alias(p) for p in payload])
