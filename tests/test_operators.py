"""Operators against brute-force versions on small made-up tables with awkward rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dimloom.operators import (
    attach_latest_in_effect,
    interval_islands,
    join_asof_latest,
    join_salted,
    keep_first,
    overlapping_pairs,
    tag_first_failure,
)
from dimloom.sources import lowercase_columns

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# ------------------------------------------------------------ deduplication


def test_keep_first_ignores_input_order_and_partitioning(spark):
    data = [(1, "b", 2), (1, "a", 9), (1, "b", 2), (None, "x", 1), (None, "y", 0), (2, None, 5), (2, "z", None)]
    df = spark.createDataFrame(data, "k bigint, s string, n bigint")
    want = {(1, "b", 2), (None, "y", 0), (2, "z", None)}
    for parts in (1, 3, 7):
        shuffled = spark.createDataFrame(random.Random(parts).sample(data, len(data)), df.schema).repartition(parts)
        assert set(tuple(r) for r in keep_first(shuffled, ["k"]).collect()) == want


# ------------------------------------------------------------ salted join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "right"])
@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_salted_join_equals_plain_join(spark, how, buckets):
    rnd = random.Random(7)
    # one key holds 90% of the left rows; NULL keys on both sides
    left = [(rnd.choice([1] * 9 + [2, 3, None]), i) for i in range(400)]
    right = [(1, "a"), (2, "b"), (2, "b2"), (None, "n"), (9, "z")]
    ldf = spark.createDataFrame(left, "k bigint, i bigint")
    rdf = spark.createDataFrame(right, "k bigint, v string")
    plain = ldf.join(rdf, ["k"], how)
    salted = join_salted(ldf, rdf, ["k"], how, buckets)
    assert rows(salted.select(*plain.columns)) == rows(plain)
    hot_only = join_salted(ldf, rdf, ["k"], how, buckets, hot_fraction=0.2)
    assert rows(hot_only.select(*plain.columns)) == rows(plain)


def test_salted_join_spreads_rows_without_a_key(spark):
    left = spark.range(400).select(F.when(F.col("id") < 20, F.col("id")).alias("k"), F.col("id").alias("i"))
    right = spark.range(20).select(F.col("id").alias("k"), F.lit("v").alias("v"))
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in zip(names, ("-1", "false", "16")):
            spark.conf.set(name, value)
        joined = join_salted(left, right, ["k"], "left", hot_fraction=0.5)
        parts = joined.where("k is null").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(parts) > 2 and sum(r["count"] for r in parts) == 380


def test_hot_keys_are_bounded_by_fraction(spark):
    from dimloom.operators import hot_keys

    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 30 + [(i,) for i in range(3, 23)] + [(None,)] * 5, "k bigint")
    assert sorted(r.k for r in hot_keys(df, ["k"], 0.2).collect()) == [1, 2]


def test_salted_full_outer_is_refused(spark):
    df = spark.createDataFrame([(1,)], "k bigint")
    with pytest.raises(ValueError):
        join_salted(df, df, ["k"], "full", 4)


# ------------------------------------------------------------ as-of join


def brute_asof(facts, hist):
    out = []
    for key, day, fid in facts:
        best = None
        for hkey, start, end, job in hist:
            if key is None or day is None or hkey != key or start is None:
                continue
            if start <= day and (end is None or day <= end) and (end is None or end >= start):
                cand = (start, job if job is not None else -(10**18))
                if best is None or cand > best[0]:
                    best = (cand, job, start)
        out.append((key, day, fid, best[1] if best else None, best[2] if best else None))
    return sorted(out, key=repr)


HIST_DDL = "k bigint, start date, end date, job bigint"
FACT_DDL = "k bigint, day date, fid bigint"


def test_asof_fixed_cases(spark):
    hist = [(1, D(2024, 1, 1), None, 1), (1, D(2024, 1, 5), D(2024, 1, 6), 2), (2, D(2024, 1, 3), D(2024, 1, 4), 7)]
    facts = [(1, D(2024, 1, 5), 1), (1, D(2024, 1, 7), 2), (2, D(2024, 1, 3), 3), (2, D(2024, 1, 4), 4),
             (2, D(2024, 1, 5), 5), (2, D(2024, 1, 2), 6), (2, D(2024, 1, 3), 7), (None, D(2024, 1, 5), 8),
             (1, None, 9)]
    hdf = spark.createDataFrame(hist, HIST_DDL)
    fdf = spark.createDataFrame(facts, FACT_DDL)
    got = join_asof_latest(fdf, hdf, "k", "k", "day", "start", "end", ["job"], start_alias="s")
    got = {r.fid: r.job for r in got.collect()}
    assert got == {1: 2, 2: 1, 3: 7, 4: 7, 5: None, 6: None, 7: 7, 8: None, 9: None}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("salt", [1, 4])
def test_asof_matches_brute_force(spark, seed, salt):
    rnd = random.Random(seed)
    base = D(2024, 1, 1)

    def day(n):
        return base + dt.timedelta(days=n)

    hist = []
    for _ in range(60):
        s = rnd.randint(0, 40)
        e = None if rnd.random() < 0.3 else s + rnd.randint(-3, 15)
        hist.append((rnd.choice([1, 2, 3, None]), day(s) if rnd.random() > 0.05 else None,
                     day(e) if e is not None else None, rnd.choice([10, 11, 12, None])))
    facts = [(rnd.choice([1, 2, 3, 4, None]), day(rnd.randint(0, 50)) if rnd.random() > 0.05 else None, i)
             for i in range(200)]
    hdf = spark.createDataFrame(hist, HIST_DDL)
    fdf = spark.createDataFrame(facts, FACT_DDL)
    got = join_asof_latest(fdf, hdf, "k", "k", "day", "start", "end", ["job"], start_alias="s", salt_buckets=salt)
    assert sorted((tuple(r) for r in got.select("k", "day", "fid", "job", "s").collect()), key=repr) == brute_asof(
        facts, hist
    )
    assert got.count() == len(facts)
    unique = fdf.dropDuplicates(["k", "day"])
    attached = attach_latest_in_effect(unique, hdf, "k", "day", "start", "end", ["job"])
    want = {(k, d): j for k, d, _, j, _ in brute_asof([tuple(r) for r in unique.collect()], hist)}
    assert {(r.k, r.day): r.job for r in attached.collect()} == want


# ------------------------------------------------------------ intervals


def brute_overlaps(intervals):
    per = {}
    for k, s, e in intervals:
        per.setdefault(k, []).append((s, e))
    out = {}
    big = D(9999, 12, 31)
    for k, items in per.items():
        pairs = 0
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                (s1, e1), (s2, e2) = items[i], items[j]
                if s1 <= (e2 or big) and s2 <= (e1 or big):
                    pairs += 1
        out[k] = (len(items), pairs)
    return out


def brute_islands(intervals, gap=1):
    per = {}
    for k, s, e in intervals:
        per.setdefault(k, []).append((s, e))
    out = []
    for k, items in per.items():
        items.sort(key=lambda x: (x[0], x[1] or D(9999, 12, 31)))
        cur = None
        for s, e in items:
            if cur and (cur[1] is None or (s - cur[1]).days <= gap):
                cur = [cur[0], None if (cur[1] is None or e is None) else max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    out.append((k, *cur))
                cur = [s, e, 1]
        out.append((k, *cur))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [4, 5])
def test_intervals_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    base = D(2020, 1, 1)
    data = []
    for _ in range(150):
        s = rnd.randint(0, 60)
        e = None if rnd.random() < 0.15 else s + rnd.randint(0, 10)
        data.append((rnd.randint(1, 6), base + dt.timedelta(days=s), base + dt.timedelta(days=e) if e is not None else None))
    data += data[:5]  # repeated rows are separate occurrences
    df = spark.createDataFrame(data, "k bigint, s date, e date")
    got = {r.k: (r.valid_rows, r.overlapping_pairs) for r in overlapping_pairs(df, ["k"], "s", "e").collect()}
    assert got == brute_overlaps(data)
    islands = interval_islands(df, ["k"], "s", "e", gap_days=1)
    assert rows(islands.select("k", "tenure_start", "tenure_end", "rows_merged")) == brute_islands(data)


# ------------------------------------------------------------ validation and names


def test_first_failed_rule_wins(spark):
    df = spark.createDataFrame([(None, -1.0), (1, -1.0), (1, 30.0), (1, 24.0), (1, None)], "e bigint, h double")
    rules = [("null_e", F.col("e").isNull()), ("null_h", F.col("h").isNull()), ("neg", F.col("h") < 0),
             ("over", F.col("h") > 24)]
    got = [r.reason for r in tag_first_failure(df, rules).collect()]
    assert got == ["null_e", "neg", "over", None, "null_h"]


def test_lowercase_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "ID bigint, Other bigint")
    assert lowercase_columns(df).columns == ["id", "other"]
    with pytest.raises(ValueError, match="collide"):
        lowercase_columns(spark.createDataFrame([(1, 2)], "`ID` bigint, `id` bigint"))


def test_broadcast_joins_hint_only_bounded_sides(spark):
    from dimloom.operators import broadcast_left, broadcast_right

    big = spark.range(0, 2000).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(1, "a"), (5, "b")], "k bigint, v string")
    hinted = broadcast_right(big, small, ["k"], "left", max_rows=10)
    assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
    assert rows(hinted) == rows(big.join(small, ["k"], "left"))
    assert rows(broadcast_left(small, big, ["k"], "inner", max_rows=1)) == rows(small.join(big, ["k"]))
    with pytest.raises(ValueError):
        broadcast_left(small, big, ["k"], "left")


def test_grid_join_splits_keys_hot_on_both_sides(spark):
    from dimloom.operators import join_grid

    left = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 60 + [2, 3, None] * 5)], "k int, a int")
    right = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 40 + [3, 4, None] * 4 + [2])], "k int, b int")
    right = right.union(right.limit(3))
    joined = join_grid(left, right, ["k"], buckets=4, hot_fraction=0.3)
    assert joined.columns == ["k", "a", "b"]
    assert rows(joined) == rows(left.join(right, ["k"]))


def test_grid_join_spreads_pairs_over_all_partitions(spark):
    from dimloom.operators import join_grid

    left = spark.range(400).selectExpr("id % 40 as k", "id as a")
    right = spark.range(400).selectExpr("id % 40 as k", "id as b")
    joined = join_grid(left, right, ["k"], hot_fraction=0.5)
    # few bytes, but many pairs: merged by size, one task would form all of them
    sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in sizes) == 4000
    assert max(row["count"] for row in sizes) < 2000
