"""Histories, differences, replaced periods and erasure on small made-up rows."""

import datetime as dt
import random
import uuid
from pathlib import Path

import pytest

from dimloom.jobs.upkeep import maintain_warehouse
from dimloom.operators.difference import apply_difference, table_difference
from dimloom.operators.history import merge_changes
from dimloom.plans.refresh import refresh_warehouse
from dimloom.plans.warehouse import WAREHOUSE_SCHEMAS
from dimloom.session import run_folder
from dimloom.sinks import (
    append_table,
    compact_table,
    create_target_tables,
    ensure_database,
    file_sizes,
    qualified,
    table_location,
    upsert_table,
)
from dimloom.sinks.catalog import forget_database, table_exists
from dimloom.sinks.erasure import erase, without_erased
from dimloom.sinks.periods import MONTH, read_months, replace_period, write_months


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def replayed(names, mails):
    """Every employee's changes applied one moment after the other."""
    out = []
    for key in {r[0] for r in names + mails}:
        name, mail, versions = (None, None), None, []
        for at in sorted({r[1] for r in names + mails if r[0] == key}):
            rank = [tuple((v is not None, v or "") for v in r[2:]) + (r[2:],) for r in names if r[:2] == (key, at)]
            name = max(rank)[-1] if rank else name
            sent = [r[2] for r in mails if r[:2] == (key, at)]
            mail = max(sent, key=lambda v: (v is not None, v or "")) if sent else mail
            if not versions or versions[-1][1:4] != (*name, mail):
                versions.append((key, *name, mail, at))
        out += [(*v, n[4] if n else None) for v, n in zip(versions, [*versions[1:], None])]
    return sorted(out, key=repr)


def test_merged_changes_match_a_replay(spark):
    rng = random.Random(8)
    names = [(rng.randrange(6), rng.randrange(9), rng.choice("ab"), rng.choice(["x", None])) for _ in range(40)]
    mails = [(rng.randrange(8), rng.randrange(9), rng.choice(["m", "n", None])) for _ in range(30)]

    def merged(names, mails):
        name = spark.createDataFrame(names, "id int, at int, first string, last string").repartition(3)
        mail = spark.createDataFrame(mails, "id int, at int, mail string")
        return rows(merge_changes({"name": (name, ["first", "last"]), "mail_row": (mail, ["mail"])}, "id", "at"))

    assert merged(names, mails) == replayed(names, mails)
    assert merged(names + names[:9], mails * 2) == replayed(names, mails)


def test_applying_a_difference_gives_the_other_table(spark):
    schema = "a string, b int, v int, w string"
    old = [("x", 1, 1, None), ("x", None, 2, "k"), (None, 1, 3, "k"), (None, None, 4, "k"), ("y", 2, None, None)]
    new = [("x", 1, 1, None), ("x", None, 2, None), (None, 1, 3, "k"), ("z", 9, 4, "k"), ("y", 2, 0, None)]
    stored, current = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    found = table_difference(stored, current, ["a", "b"])
    assert rows(found) == sorted(
        [
            ("x", None, "changed", 2, 2, "k", None),
            (None, None, "extra", 4, None, "k", None),
            ("z", 9, "missing", None, 4, None, "k"),
            ("y", 2, "changed", None, 0, None, None),
        ],
        key=repr,
    )
    assert rows(apply_difference(stored, found, ["a", "b"])) == rows(current)
    assert table_difference(stored, stored, ["a", "b"]).count() == 0


DAYS = {"day": "date", "v": "int"}


def test_only_the_period_is_replaced(spark):
    def table(value, skip=()):
        days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(0, 150, 5)]
        return [(d, value) for d in days if d not in skip] + [(None, value)]

    first, last = dt.date(2024, 2, 10), dt.date(2024, 4, 10)
    march = {d for d, _ in table(0) if d and d.month == 3}  # the new build has no row there
    stored, rebuilt = table(1), table(2, march)
    expected = [r for r in stored if not (r[0] and first <= r[0] <= last)] + [r for r in rebuilt if r[0] and first <= r[0] <= last]

    def result(*periods):
        folder = run_folder(spark, "period-test")
        write_months(spark.createDataFrame(stored, "day date, v int"), folder, "day")
        untouched = set(Path(folder, f"{MONTH}=2024-05-01").iterdir())
        for begin, end in periods:
            replace_period(spark, folder, spark.createDataFrame(rebuilt, "day date, v int"), "day", begin, end, DAYS)
        assert set(Path(folder, f"{MONTH}=2024-05-01").iterdir()) == untouched
        return rows(read_months(spark, folder, DAYS))

    assert result((first, last)) == sorted(expected, key=repr)
    assert result((first, last), (first, last)) == sorted(expected, key=repr)
    middle = dt.date(2024, 3, 5)
    assert result((first, middle), (middle + dt.timedelta(days=1), last)) == sorted(expected, key=repr)


@pytest.fixture()
def people(spark):
    root, database = run_folder(spark, "erasure-test"), f"spark_catalog.erasure_{uuid.uuid4().hex[:8]}"
    schema = {"people": {"id": "int", "name": "string"}}
    ensure_database(spark, database, f"{root}/db")
    create_target_tables(spark, database, schema, root)
    return root, database, schema, qualified(database, "people")


def test_erased_values_leave_every_file_and_stay_away(spark, people):
    root, _, _, table = people
    # invented names
    batch = spark.createDataFrame([(1, "Secretina"), (2, "Bo"), (3, None)], "id int, name string")
    upsert_table(spark, table, batch.where("id < 3"), ["id"], root)
    upsert_table(spark, table, batch, ["id"], root)
    due = spark.createDataFrame([(1,), (7,), (None,)], "id int")
    for _ in range(2):
        assert erase(spark, table, due, "id", ["id"], root) == []
        upsert_table(spark, table, without_erased(spark, table, batch, "id", ["id"]), ["id"], root)
        assert rows(spark.table(table)) == [(1, None), (2, "Bo"), (3, None)]
    held = [spark.read.parquet(str(folder)) for folder in Path(root).glob("*people/v-*")]
    assert held and all("Secretina" not in [r.name for r in df.collect()] for df in held)


def test_a_forgotten_database_is_found_again(spark, people):
    root, database, schema, table = people
    upsert_table(spark, table, spark.createDataFrame([(1, "a")], "id int, name string"), ["id"], root)
    forget_database(spark, database)
    assert not table_exists(spark, table)
    session = spark.newSession()
    ensure_database(session, database, f"{root}/db")
    assert create_target_tables(session, database, schema, root) == []
    assert rows(session.table(table)) == [(1, "a")]


def test_only_folders_of_this_process_are_removed(spark, people, monkeypatch):
    root, _, _, table = people
    for name in "ab":
        upsert_table(spark, table, spark.createDataFrame([(1, name)], "id int, name string"), ["id"], root)
    monkeypatch.setattr("dimloom.sinks.catalog._made_here", set())
    left = erase(spark, table, spark.createDataFrame([(1,)], "id int"), "id", ["id"], root)
    assert len(left) == 2 and all(Path(folder).exists() for folder in left)


def test_upkeep_changes_no_row_and_orders_the_fact_by_date(spark, test_data_dir):
    root, database = run_folder(spark, "upkeep-test"), f"upkeep_test_{uuid.uuid4().hex[:8]}"
    refresh_warehouse(spark, f"{test_data_dir}/odd", database, root, report_sources=False)
    before = {name: rows(spark.table(qualified(database, name))) for name in WAREHOUSE_SCHEMAS}
    for _ in range(2):
        sizes = {r.table_name: r for r in maintain_warehouse(spark, database, root, 300).collect()}
        assert {name: rows(spark.table(qualified(database, name))) for name in WAREHOUSE_SCHEMAS} == before
    for name, stored in before.items():
        assert sizes[name].row_count == len(stored)
        assert sizes[name].largest_file <= 300
        assert sizes[name].file_count <= max(1, 2 * -(-len(stored) // 300))
        versions = Path(table_location(spark, qualified(database, name)).removeprefix("file:")).parent
        assert len(list(versions.glob("v-*"))) == 1
    fact = spark.table(qualified(database, "fact_employee_work")).select("_metadata.file_path", "work_date")
    days = {}
    for path, day in fact.collect():
        days.setdefault(path, []).append(day or dt.date.min)
    spans = sorted((min(d), max(d)) for d in days.values())
    assert len(spans) > 3
    assert all(last <= first for (_, last), (first, _) in zip(spans, spans[1:]))


def test_a_value_with_most_rows_fills_several_files(spark):
    root, database = run_folder(spark, "cluster-test"), f"cluster_test_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, f"{root}/{database}.db")
    create_target_tables(spark, database, {"t": {"k": "bigint", "v": "bigint"}, "empty": {"k": "bigint"}}, root)
    table = qualified(database, "t")
    append_table(spark, table, spark.range(2000).selectExpr("if(id % 4 = 0, id, 7) as k", "id as v").repartition(9))
    compact_table(spark, table, root, 200, "k")
    dealt = spark.table(table).where("k = 7").select("_metadata.file_path").distinct()
    assert dealt.count() >= 7
    assert file_sizes(spark, table).first().largest_file <= 200
    compact_table(spark, qualified(database, "empty"), root, 200, "k")
    empty = file_sizes(spark, qualified(database, "empty")).first()
    assert (empty.row_count, empty.largest_file) == (0, 0) and empty.file_count <= 1
