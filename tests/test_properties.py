"""Property tests on generated small tables (few examples: each runs Spark jobs)."""

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimloom.operators import join_salted, keep_first
from dimloom.session import run_folder
from dimloom.sinks import create_target_tables, ensure_database, qualified, upsert_table

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
texts = st.one_of(st.none(), st.text(alphabet="aB ", max_size=3))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(
    left=st.lists(st.tuples(keys, st.integers(0, 5)), max_size=40),
    right=st.lists(st.tuples(keys, texts), max_size=8),
    buckets=st.integers(1, 6),
    how=st.sampled_from(["inner", "left", "left_semi", "left_anti"]),
)
def test_salted_join_is_the_plain_join(spark, left, right, buckets, how):
    ldf = spark.createDataFrame(left, "k bigint, i bigint")
    rdf = spark.createDataFrame(right, "k bigint, v string")
    plain = ldf.join(rdf, ["k"], how)
    assert rows(join_salted(ldf, rdf, ["k"], how, buckets).select(*plain.columns)) == rows(plain)


@SETTINGS
@given(data=st.lists(st.tuples(keys, texts, st.one_of(st.none(), st.integers(0, 3))), max_size=30),
       parts=st.integers(1, 5), seed=st.randoms())
def test_dedup_ignores_order_and_partitioning(spark, data, parts, seed):
    shuffled = list(data)
    seed.shuffle(shuffled)
    a = spark.createDataFrame(data, "k bigint, s string, n bigint")
    b = spark.createDataFrame(shuffled, "k bigint, s string, n bigint").repartition(parts)
    assert rows(keep_first(a, ["k"])) == rows(keep_first(b, ["k"]))
    assert len(rows(keep_first(a, ["k"]))) == len({r[0] for r in data})


@SETTINGS
@given(first=st.lists(st.tuples(keys, texts), max_size=10), second=st.lists(st.tuples(keys, texts), max_size=10))
def test_upsert_replay_changes_nothing(spark, first, second):
    root = run_folder(spark, "prop-upsert")
    database = f"prop_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, f"{root}/{database}.db")
    create_target_tables(spark, database, {"t": {"k": "bigint", "v": "string"}}, root)
    name = qualified(database, "t")
    upsert_table(spark, name, spark.createDataFrame(first, "k bigint, v string"), ["k"], root)
    batch = spark.createDataFrame(second, "k bigint, v string")
    upsert_table(spark, name, batch, ["k"], root)
    after = rows(spark.table(name))
    replay = upsert_table(spark, name, batch, ["k"], root)
    assert replay["inserted"] == 0 and replay["updated"] == 0
    assert rows(spark.table(name)) == after
    assert len(after) == len({r[0] for r in first} | {r[0] for r in second})
