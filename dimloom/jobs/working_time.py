"""Jobs over clock-in times: rest and weekly hours, people present at once, and pay against work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom import plans
from dimloom.functions import cast_decimal, clean_trim_lower, month_start
from dimloom.jobs._io import read
from dimloom.jobs.joins import org_keys

DAY_SECONDS = 86_400
_EPOCH = "1970-01-01"


def shifts(attendance: DataFrame) -> DataFrame:
    """Start and end of every plausible clock-in record, in wall-clock seconds since 1970.

    A record needs an employee, a time, and more than 0 and at most 24 hours.
    The start loses its fraction of a second; the length is rounded to seconds.
    """
    at, hours = F.col("work_date"), F.col("hours_worked")
    day = F.datediff(at, F.lit(_EPOCH).cast("date")).cast("bigint")
    start = day * DAY_SECONDS + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    return attendance.where(
        F.col("employee_id").isNotNull() & at.isNotNull() & (hours > 0) & (hours <= 24)
    ).select(
        "employee_id",
        day.alias("day_number"),
        start.alias("starts"),
        (start + F.round(hours * 3600).cast("bigint")).alias("ends"),
        "hours_worked",
    )


def _date(day_number: Column) -> Column:
    return F.date_add(F.lit(_EPOCH).cast("date"), day_number.cast("int"))


def working_time_breaches(
    spark: SparkSession, source_dir: str, min_rest_hours: float = 11, max_week_hours: float = 48
) -> DataFrame:
    """Employee-days begun after too little rest, or ending seven days with too many hours.

    Records are reduced to one row per employee and day before they are shuffled,
    so the windows hold at most one row per calendar day, however busy an account.
    """
    days = (
        shifts(read(spark, source_dir, "attendance"))
        .groupBy("employee_id", "day_number")
        .agg(
            F.min("starts").alias("starts"),
            F.max("ends").alias("ends"),
            F.max(cast_decimal("hours_worked", 10, 2)).alias("hours"),
        )
    )
    in_order = Window.partitionBy("employee_id").orderBy("day_number")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    judged = days.select(
        "employee_id",
        _date(F.col("day_number")).alias("day"),
        (F.col("starts") - F.max("ends").over(earlier)).alias("rest_seconds"),
        F.sum("hours").over(in_order.rangeBetween(-6, 0)).cast("decimal(20,2)").alias("week_hours"),
    )
    return judged.withColumns(
        {
            "short_rest": F.coalesce(F.col("rest_seconds") < min_rest_hours * 3600, F.lit(False)),
            "long_week": F.col("week_hours") > max_week_hours,
        }
    ).where("short_rest or long_week")


def presence(shifts: DataFrame) -> DataFrame:
    """When each employee is present on each day: separate spans, in seconds after midnight.

    Shifts are cut at midnight and those that overlap or touch are merged. A shift
    lasts at most a day, so it is cut at most once, and an employee-day has no more
    spans than seconds.
    """
    midnight = (F.col("day_number") + 1) * DAY_SECONDS
    today = F.struct(F.col("day_number").alias("n"), F.col("starts").alias("s"), F.least("ends", midnight).alias("e"))
    tomorrow = F.struct((F.col("day_number") + 1).alias("n"), midnight.alias("s"), F.col("ends").alias("e"))
    pieces = (
        shifts.select("employee_id", F.inline(F.array(today, tomorrow)))
        .where("e > s")
        .groupBy("employee_id", "n", (F.col("s") - F.col("n") * DAY_SECONDS).alias("s"))
        .agg(F.max(F.col("e") - F.col("n") * DAY_SECONDS).alias("e"))
    )
    in_order = Window.partitionBy("employee_id", "n").orderBy("s")
    before = F.max("e").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    span = F.sum(F.when(F.col("s") <= F.col("before"), 0).otherwise(1)).over(in_order)
    return (
        pieces.withColumn("before", before)
        .withColumn("span", span)
        .groupBy("employee_id", F.col("n").alias("day_number"), "span")
        .agg(F.min("s").alias("starts"), F.max("e").alias("ends"))
    )


def peak_presence_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most employees present at one moment, per office location and day, and when that was first so.

    Arrivals and departures are summed per second before the running count, so
    one location's day never holds more rows than a day has seconds.
    """
    locations = read(spark, source_dir, "office_locations")
    homes = (
        org_keys(read(spark, source_dir, "employees"), read(spark, source_dir, "departments"), locations)
        .groupBy("employee_id")
        .agg(F.max("location_hk").alias("location_hk"))
    )
    first = (F.col("span") == 1).cast("int")
    moves = F.array(
        F.struct(F.col("starts").alias("second"), F.lit(1).alias("change"), first.alias("newcomer")),
        F.struct(F.col("ends").alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("newcomer")),
    )
    changes = (
        presence(shifts(read(spark, source_dir, "attendance")))
        .join(homes, "employee_id", "left")
        .select("location_hk", "day_number", F.inline(moves))
        .groupBy("location_hk", "day_number", "second")
        .agg(F.sum("change").alias("change"), F.sum("newcomer").alias("newcomers"))
    )
    present = F.sum("change").over(Window.partitionBy("location_hk", "day_number").orderBy("second"))
    peaks = (
        changes.withColumn("present", present)
        .groupBy("location_hk", "day_number")
        .agg(
            F.sum("newcomers").alias("employees"),
            F.max(F.struct("present", (-F.col("second")).alias("before"))).alias("top"),
        )
    )
    cities = plans.dim_location(locations).select("location_hk", "city")
    day = _date(F.col("day_number"))
    after_midnight = F.make_dt_interval(secs=(-F.col("top.before")).cast("decimal(18,6)"))
    return peaks.join(cities, "location_hk", "left").select(
        "location_hk",
        day.alias("day"),
        "city",
        "employees",
        F.col("top.present").alias("peak"),
        (day.cast("timestamp_ntz") + after_midnight).alias("peak_start"),
    )


def payroll_attendance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, employees paid though unknown, gone or absent, and employees who worked without pay.

    Only the latest correction of a pay line counts, and only if it pays anything.
    Pay, work and approved leave are counted together, so the three meet without a
    join. The days of a month are the bits of one number, so each task holds a row
    per employee and month, not per day.
    """
    columns = ["loaded_at", "gross_pay", "tax_amount", "employee_id", "pay_period_end"]
    paid = (
        read(spark, source_dir, "payroll_transactions")
        .groupBy("payroll_id")
        .agg(F.max(F.struct(*columns)).alias("line"))
        .select("line.*")
        .where("gross_pay > 0")
        .select("employee_id", F.col("pay_period_end").alias("day"), F.lit("pay").alias("kind"))
    )
    worked = read(spark, source_dir, "attendance").where("hours_worked > 0")
    away = read(spark, source_dir, "leave_records").where(clean_trim_lower("status") == "approved")
    days = [
        df.select("employee_id", F.to_date("work_date").alias("day"), F.lit(kind).alias("kind"))
        for df, kind in ((worked, "work"), (away, "leave"))
    ]

    def distinct_days(kind: str) -> Column:
        bits = F.bit_or(F.when(F.col("kind") == kind, F.expr("shiftleft(1L, day(day))")))
        return F.coalesce(F.bit_count(bits), F.lit(0)).cast("bigint")

    counts = (
        paid.unionByName(days[0])
        .unionByName(days[1])
        .where("employee_id is not null and day is not null")
        .groupBy(month_start("day").alias("month"), "employee_id")
        .agg(
            F.count_if(F.col("kind") == "pay").alias("pay_lines"),
            distinct_days("work").alias("worked_days"),
            distinct_days("leave").alias("leave_days"),
        )
    )
    staff = (
        read(spark, source_dir, "employees")
        .groupBy("employee_id")
        .agg(F.max("termination_date").alias("left_on"), F.lit(True).alias("known"))
    )
    is_paid = F.col("pay_lines") > 0
    finding = (
        F.when(is_paid & F.col("known").isNull(), "unknown_employee")
        .when(is_paid & (F.col("left_on") < F.col("month")), "paid_after_leaving")
        .when(is_paid & (F.col("worked_days") + F.col("leave_days") == 0), "paid_without_work")
        .when(~is_paid & (F.col("worked_days") > 0), "worked_without_pay")
    )
    return (
        counts.join(staff, "employee_id", "left")
        .select("month", "employee_id", finding.alias("finding"), "pay_lines", "worked_days", "leave_days")
        .where("finding is not null")
    )
