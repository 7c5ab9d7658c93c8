"""Stored-table loads: upsert, appends and compaction, on small made-up batches."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from dimloom.sinks import (
    append_new_keys,
    append_table,
    compact_table,
    create_target_tables,
    ensure_database,
    merge_metrics,
    qualified,
    upsert_table,
)
from dimloom.session import run_folder

SCHEMA = {"k": "bigint", "v": "string"}


@pytest.fixture()
def table(spark):
    root = run_folder(spark, "sink-test")
    database = f"sink_test_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, f"{root}/{database}.db")
    create_target_tables(spark, database, {"t": SCHEMA, "skipped": None}, root)
    assert not spark.catalog.tableExists(f"{database}.skipped")
    return qualified(database, "t"), root


def stored(spark, name):
    return sorted((tuple(r) for r in spark.table(name).collect()), key=repr)


def batch(spark, data):
    return spark.createDataFrame(data, "k bigint, v string")


def test_upsert_overwrites_inserts_and_keeps(spark, table):
    name, root = table
    upsert_table(spark, name, batch(spark, [(1, "a"), (2, "b")]), ["k"], root)
    metrics = upsert_table(spark, name, batch(spark, [(2, None), (3, "c")]), ["k"], root)
    assert stored(spark, name) == [(1, "a"), (2, None), (3, "c")]
    assert metrics == {"inserted": 1, "updated": 1, "unchanged_in_batch": 0, "untouched": 1, "rows_after": 3}
    replay = upsert_table(spark, name, batch(spark, [(2, None), (3, "c")]), ["k"], root)
    assert replay["inserted"] == 0 and replay["updated"] == 0
    assert stored(spark, name) == [(1, "a"), (2, None), (3, "c")]


def test_upsert_matches_null_keys(spark, table):
    name, root = table
    upsert_table(spark, name, batch(spark, [(None, "x")]), ["k"], root)
    upsert_table(spark, name, batch(spark, [(None, "y"), (None, "z")]), ["k"], root)
    assert stored(spark, name) == [(None, "z")]


def test_merge_metrics_compare_nulls_as_equal(spark):
    target = batch(spark, [(1, None), (2, "b"), (4, "d")])
    incoming = batch(spark, [(1, None), (2, "B"), (3, "c")])
    got = merge_metrics(target, incoming, ["k"]).first().asDict()
    assert got == {"inserted": 1, "updated": 1, "unchanged_in_batch": 1, "untouched": 1, "rows_after": 4}


def test_plain_append_doubles_and_key_append_does_not(spark, table):
    name, root = table
    b = batch(spark, [(1, "a"), (2, "b"), (None, "n")])
    append_new_keys(spark, name, b, ["k"])
    append_new_keys(spark, name, b, ["k"])
    append_new_keys(spark, name, batch(spark, [(1, "changed"), (5, "e")]), ["k"])
    assert stored(spark, name) == [(1, "a"), (2, "b"), (5, "e"), (None, "n")]
    append_table(spark, name, b.select("v", "k"))
    assert len(stored(spark, name)) == 7


def test_key_append_takes_the_greatest_row_and_counts_grains(spark, table):
    name, _ = table
    first = batch(spark, [(1, "a"), (1, "b"), (1, None), (None, None)])
    assert append_new_keys(spark, name, first, ["k"]) == {"appended": 2, "skipped": 0}
    more = batch(spark, [(1, "z"), (2, "x"), (2, "y"), (None, "n")])
    assert append_new_keys(spark, name, more, ["k"], order=[F.col("v").asc()]) == {"appended": 1, "skipped": 2}
    assert stored(spark, name) == [(1, "b"), (2, "x"), (None, None)]


def test_compaction_keeps_rows_and_bounds_files(spark, table):
    name, root = table
    data = [(i, f"v{i % 7}") for i in range(1000)]
    append_table(spark, name, batch(spark, data).repartition(40))
    before = stored(spark, name)
    location = compact_table(spark, name, root, rows_per_file=300)
    files = [f for f in os.listdir(location.replace("file:", "")) if f.endswith(".parquet")]
    assert len(files) <= 4 + 4
    assert stored(spark, name) == before
    counts = [spark.read.parquet(os.path.join(location, f)).count() for f in files]
    assert max(counts) <= 300


def test_bounded_key_append_equals_unbounded(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    root = run_folder(spark, "sink-bound")
    database = f"sink_bound_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, f"{root}/{database}.db")
    create_target_tables(spark, database, {"a": {"k": "bigint", "d": "date"}, "b": {"k": "bigint", "d": "date"}}, root)
    day = dt.date(2024, 5, 1)
    first = spark.createDataFrame([(1, day), (2, day + dt.timedelta(days=40))], "k bigint, d date")
    second = spark.createDataFrame([(2, day + dt.timedelta(days=40)), (3, day + dt.timedelta(days=41))], "k bigint, d date")
    for name, bound in (("a", None), ("b", F.col("d") >= F.lit(day + dt.timedelta(days=35)))):
        append_new_keys(spark, qualified(database, name), first, ["k", "d"])
        append_new_keys(spark, qualified(database, name), second, ["k", "d"], stored_where=bound)
    assert stored(spark, qualified(database, "a")) == stored(spark, qualified(database, "b"))
    assert len(stored(spark, qualified(database, "b"))) == 3


def test_empty_batches_load_nothing(spark, table):
    name, root = table
    empty = batch(spark, [])
    assert upsert_table(spark, name, empty, ["k"], root)["rows_after"] == 0
    assert append_new_keys(spark, name, empty.where("k > 1"), ["k"]) == {"appended": 0, "skipped": 0}
    assert stored(spark, name) == []
