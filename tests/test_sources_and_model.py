"""Source readers, the schema check and the model-driven builder."""

from graphlib import CycleError

import pytest
from pyspark.sql import functions as F

from dimloom import plans
from dimloom.jobs import sources as source_jobs
from dimloom.plans.model import ColumnMapping, build_from_model, build_order, build_warehouse, model_from_table, read_model
from dimloom.session import run_folder
from dimloom.sources import check_sources, read_csv_header, read_source, read_sources, trailing_days
from oracle import data_dir


def test_csv_round_trip_keeps_text(spark):
    # made-up leave notes with separators, quotes, line breaks and padding
    data = [("1", "7,5", 'said "half"', "two\nlines"), ("2", " 8 ", "", None), ("3", None, "x", "  padded  ")]
    df = spark.createDataFrame(data, "id string, hours string, note string, other string")
    folder = run_folder(spark, "csv-test")
    writer = df.coalesce(1).write.option("header", True).option("escape", '"').option("emptyValue", "")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
    got = sorted(tuple(r) for r in read_csv_header(spark, folder).collect())
    assert got == [("1", "7,5", 'said "half"', "two\nlines"), ("2", " 8 ", None, None), ("3", None, "x", "  padded  ")]


def test_missing_optional_source_is_absent_and_required_fails(spark):
    folder = data_dir("sf0.001")
    got = read_sources(spark, folder, ["employees", "no_such_source"])
    assert set(got) == {"employees"}
    with pytest.raises(FileNotFoundError):
        read_sources(spark, folder, ["no_such_source"], required=["no_such_source"])


def test_schema_check_requires_employees(spark):
    folder = data_dir("sf0.001")
    with pytest.raises(ValueError, match="employees"):
        check_sources(spark, {"jobs": read_source(spark, folder, "jobs")})
    emp = read_source(spark, folder, "employees").drop("employee_id")
    with pytest.raises(ValueError, match="employee_id"):
        check_sources(spark, {"employees": emp})
    got = source_jobs.source_schema_check(spark, folder).where(F.col("source_name") == "attendance").collect()
    assert {r.column_name: (r.present, r.data_type) for r in got} == {
        "employee_id": (True, "bigint"),
        "work_date": (True, "timestamp_ntz"),
        "hours_worked": (True, "double"),
    }


def test_trailing_filter_reaches_the_scan(spark):
    folder = data_dir("sf0.001")
    df = read_source(spark, folder, "attendance", trailing_days("work_date", "2024-07-05", 35))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(work_date), GreaterThanOrEqual(work_date" in plan


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def built_by_hand(spark):
    sources = read_sources(spark, data_dir("odd"))
    return sources, plans.build_dimensions(sources) | plans.build_facts(sources)


@pytest.mark.parametrize("target", list(plans.WAREHOUSE_SCHEMAS))
def test_model_reproduces_hand_written_builders(built_by_hand, target):
    sources, by_hand = built_by_hand
    shuffled = sorted(read_model(), key=lambda m: m.target_column[::-1])
    built = build_from_model(shuffled, sources, target)
    assert dict(built.dtypes) == plans.WAREHOUSE_SCHEMAS[target]
    assert rows(built) == rows(by_hand[target].select(*built.columns))


def test_targets_are_built_after_those_they_look_up():
    order = build_order(reversed(read_model()))
    assert set(order) == set(plans.WAREHOUSE_SCHEMAS)
    assert order.index("fact_employee_work") > max(order.index("dim_employee"), order.index("dim_job"))
    circle = [ColumnMapping("a", "k", "s", "x", "hash_lookup", "string", lookup="b")]
    with pytest.raises(ValueError, match="lacks"):
        build_order(circle)
    with pytest.raises(CycleError):
        build_order([*circle, ColumnMapping("b", "k", "s", "x", "hash_lookup", "string", lookup="a")])


def test_a_changed_mapping_changes_the_built_target(spark):
    head = "target_table,target_column,source_table,source_column,rule,data_type,is_key,position,match,lookup,pick"
    mappings = [
        ("badge", "name", "people", "name", "{}", "string", "true", "1", None, None, None),
        ("badge", "desk", "desks", "desk", "copy", "int", "false", "2", "id", None, None),
    ]
    people = spark.createDataFrame([(1, " Ann "), (1, " Ann "), (2, "Bo")], "id int, name string")
    desks = spark.createDataFrame([(1, 4), (1, 7), (3, 1), (None, 9)], "id int, desk int")

    def built(rule):
        table = [tuple(v and v.format(rule) for v in row) for row in mappings]
        model = model_from_table(spark.createDataFrame(table, ", ".join(f"{c} string" for c in head.split(","))))
        return rows(build_warehouse(model, {"people": people, "desks": desks})["badge"])

    assert built("trim") == [("Ann", 7), ("Bo", None)]
    assert built("upper") == [(" ANN ", 7), ("BO", None)]
    with pytest.raises(ValueError, match="unknown rule"):
        built("no_such_rule")


def test_targets_without_their_driving_source_are_left_out(spark):
    sources = read_sources(spark, data_dir("sf0.001"), ["employees", "attendance", "jobs"])
    built = build_warehouse(read_model(), sources)
    assert set(built) == {"dim_employee", "dim_job", "dim_date", "fact_employee_work"}
    by_hand = plans.fact_employee_work(sources["attendance"], sources["employees"], jobs=sources["jobs"])
    assert rows(built["fact_employee_work"]) == rows(by_hand)


def test_stand_ins_and_projections(spark):
    from dimloom.sources import empty_source, fill_missing_columns, project_columns

    stand_in = empty_source(spark, "employee_personal")
    assert stand_in.count() == 0
    assert stand_in.columns == ["employee_id", "first_name", "last_name", "gender", "birth_date"]
    df = spark.createDataFrame([(1, "a")], "id bigint, Name string")
    filled = fill_missing_columns(df, {"name": "string", "end_date": "date"})
    assert filled.columns == ["id", "Name", "end_date"]
    assert filled.schema["end_date"].dataType.simpleString() == "date"
    out = project_columns(filled, {"key": "id", "upper_name": F.upper("Name")})
    assert [tuple(r) for r in out.collect()] == [(1, "A")]


def test_sources_from_the_catalog_are_keyed_by_short_name(spark):
    folder = data_dir("sf0.001")
    spark.read.parquet(f"{folder}/jobs.parquet").createOrReplaceTempView("jobs_landing")
    got = read_sources(spark, None, ["jobs_landing", "absent_landing"], {"jobs_landing": "job_id IS NOT NULL"},
                       required=[])
    assert set(got) == {"jobs_landing"}
    assert got["jobs_landing"].count() == spark.read.parquet(f"{folder}/jobs.parquet").count()
