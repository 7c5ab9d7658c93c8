"""Column profiles against the same figures worked out row by row."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from dimloom.jobs.sources import source_profile
from dimloom.sources.profile import profile_columns
from oracle import SOURCES, data_dir


def test_profile_of_odd_values(spark):
    nan, day = float("nan"), dt.date(2024, 2, 29)
    data = [(0.0, "", day, True), (-0.0, "a", None, True), (nan, "é 𝄞", day, None), (nan, "A", day, False), (None, None, None, None)]
    got = {r.column_name: r for r in profile_columns(spark.createDataFrame(data, "`x.y` double, t string, d date, b boolean")).collect()}
    assert tuple(got["x.y"])[1:7] == (5, 1, 2, 2, 0.0, 0.0)
    assert tuple(got["t"])[1:5] == (5, 1, 4, 1) and (got["t"].min_length, got["t"].max_length) == (0, 3)
    assert tuple(got["d"])[1:5] == (5, 2, 1, 3) and got["d"].min_time == dt.datetime(2024, 2, 29)
    assert tuple(got["b"])[1:5] == (5, 2, 2, 2) and got["b"].min_number is None


def test_profile_of_an_empty_table(spark):
    got = profile_columns(spark.createDataFrame([], "n int, t string")).collect()
    assert sorted(tuple(r) for r in got) == [(c, 0, 0, 0, 0, *[None] * 6) for c in ("n", "t")]


@pytest.mark.parametrize("scale", ["odd"])
def test_profile_of_the_sources(spark, scale):
    got = {(r.source_name, r.column_name): r for r in source_profile(spark, data_dir(scale)).collect()}
    want = {}
    for source in SOURCES:
        found = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir(scale)}/{source}.parquet')")
        for name, *values in zip(found.columns, *found.fetchall()):
            counts = Counter(v for v in values if v is not None)
            want[source, name] = (len(values), values.count(None), len(counts), max(counts.values(), default=0))
    assert {key: tuple(r)[2:6] for key, r in got.items()} == want
