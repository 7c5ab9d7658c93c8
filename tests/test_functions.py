"""Column functions on small made-up values, including the awkward ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dimloom.functions import (
    cast_decimal,
    clean_initcap,
    clean_trim,
    clean_trim_lower,
    clean_trim_upper,
    date_key,
    hash_key,
    hash_key_composite,
    net_amount,
    parse_date_text,
    parse_decimal_text,
)


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_only_a_time_may_follow_a_date(spark):
    values = ["2019-05-01 08:00", "2019-05-01T08:00:00.5Z", "2019-05-01 tbd", "2019-05-01 ", "2019-05-01T"]
    days = [r.d for r in one_col(spark, values).select(parse_date_text("v").alias("d")).collect()]
    assert [d is not None for d in days] == [True, True, False, False, False]


def test_hash_key_of_id_text_and_null(spark):
    rows = one_col(spark, [1, None], "v bigint").select(hash_key("v").alias("h")).collect()
    assert rows[0].h == "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
    assert rows[1].h is None


def test_composite_hash_keeps_boundaries_and_null_positions(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None), (None, "a"), (None, None)], "a string, b string")
    hashes = [r.h for r in df.select(hash_key_composite("a", "b").alias("h")).collect()]
    assert None not in hashes
    assert len(set(hashes)) == 5


def test_composite_hash_is_sha256_of_json_array(spark):
    import hashlib

    df = spark.createDataFrame([(1, dt.date(2024, 1, 5)), (None, dt.date(2024, 1, 5))], "id bigint, d date")
    got = [r.h for r in df.select(hash_key_composite("id", "d").alias("h")).collect()]
    assert got[0] == hashlib.sha256(b'["1","2024-01-05"]').hexdigest()
    assert got[1] == hashlib.sha256(b'[null,"2024-01-05"]').hexdigest()


def test_trim_strips_only_spaces(spark):
    got = [r.t for r in one_col(spark, [" \ta ", " b ", None]).select(clean_trim("v").alias("t")).collect()]
    assert got == ["\ta", " b", None]


def test_initcap_splits_on_spaces_only(spark):
    values = ["new YORK", "winston-salem", "o'fallon", "\tnew york", " éCOLE  x"]
    got = [r.c for r in one_col(spark, values).select(clean_initcap("v").alias("c")).collect()]
    assert got == ["New York", "Winston-salem", "O'fallon", "\tnew York", " École  X"]


def test_codes_and_emails(spark):
    df = one_col(spark, [" f", "m ", "unknown", None])
    assert [r.g for r in df.select(clean_trim_upper("v").alias("g")).collect()] == ["F", "M", "UNKNOWN", None]
    df = one_col(spark, ["  A.B@Example.COM ", "x at Example.org"])
    assert [r.e for r in df.select(clean_trim_lower("v").alias("e")).collect()] == [
        "a.b@example.com",
        "x at example.org",
    ]


def test_strict_date_text(spark):
    values = ["2024-02-10", "2024-02-30", "junk", "2019-05-01 00:00:00", "2019-05-01T08:30", " 2019-05-01",
              "31/12/1985", "19851231", "9999-12-31", "", None]
    rows = one_col(spark, values).select(parse_date_text("v").alias("d")).collect()
    got = [r.d for r in rows]
    assert got == [dt.date(2024, 2, 10), None, None, dt.date(2019, 5, 1), dt.date(2019, 5, 1), None,
                   None, None, dt.date(9999, 12, 31), None, None]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 10),), (None,)], "d date")
    assert [r.k for r in df.select(date_key("d").alias("k")).collect()] == [20240210, None]


def test_typed_in_decimals(spark):
    values = ["8", " 8 ", "\t4.5\n", "-8", "2.125", "3.333", "half", "7,5", "", "x", "123456789.0", "-1.005", None]
    got = [r.h for r in one_col(spark, values).select(parse_decimal_text("v").alias("h")).collect()]
    assert got == [Decimal("8.00"), Decimal("8.00"), Decimal("4.50"), Decimal("-8.00"), Decimal("2.13"),
                   Decimal("3.33"), None, None, None, None, None, Decimal("-1.01"), None]


def test_double_rounds_half_away_from_zero(spark):
    df = one_col(spark, [1.005, -1.005, 2.675, None], "v double")
    got = [r.h for r in df.select(cast_decimal("v", 10, 2).alias("h")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.68"), None]


def test_net_is_computed_after_rounding(spark):
    df = spark.createDataFrame(
        [(Decimal("10.0050"), Decimal("0.0040")), (Decimal("10.0000"), None)], "g decimal(18,4), t decimal(18,4)"
    )
    got = [r.n for r in df.select(net_amount("g", "t").alias("n")).collect()]
    assert got == [Decimal("10.01"), None]


def test_functions_stay_native(spark):
    df = one_col(spark, ["2024-02-10"]).select(parse_date_text("v"), parse_decimal_text("v"), hash_key("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_wall_clock_literal_ignores_session_zone(spark):
    from dimloom.functions import wall_clock

    df = spark.createDataFrame([("2024-03-31 23:30:00",), ("2024-04-01 00:30:00",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t")
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert df.where(F.col("t") < wall_clock(dt.datetime(2024, 4, 1))).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_safe_cast_and_zero_default(spark):
    from dimloom.functions import cast_numeric_safe, coalesce_zero

    df = one_col(spark, ["x", "123456789.0", "-1.005", None])
    got = [r.v for r in df.select(cast_numeric_safe("v", "decimal(10,2)").alias("v")).collect()]
    assert got == [None, None, Decimal("-1.01"), None]
    z = df.select(coalesce_zero(cast_numeric_safe("v", "decimal(10,2)"), "decimal(10,2)").alias("z"))
    assert [r.z for r in z.collect()] == [Decimal("0.00"), Decimal("0.00"), Decimal("-1.01"), Decimal("0.00")]
    assert z.schema["z"].dataType.simpleString() == "decimal(10,2)"
