"""Source tables.

A source is found either in the session catalog (``location=None``; the
name is a table identifier) or as Parquet under a folder (``location`` is
the folder; the source is ``<location>/<name>.parquet`` or ``<location>/<name>``).
Filters are Column predicates or SQL text applied right after the scan, so
Catalyst pushes them into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.errors import AnalysisException

# The ten raw HR sources of the warehouse and the columns it reads from each,
# with the type the warehouse expects when a source has to be stood in for.
SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "employees": {"employee_id": "bigint"},
    "employee_personal": {
        "employee_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "birth_date": "string",
    },
    "employee_contact": {"employee_id": "bigint", "email": "string"},
    "departments": {"department_id": "bigint", "department_name": "string"},
    "jobs": {"job_id": "bigint", "job_title": "string"},
    "office_locations": {"location_id": "bigint", "city": "string"},
    "attendance": {"employee_id": "bigint", "work_date": "timestamp_ntz", "hours_worked": "double"},
    "leave_records": {"employee_id": "bigint", "work_date": "date", "leave_hours": "string"},
    "job_history": {"employee_id": "bigint", "job_id": "bigint", "start_date": "string", "end_date": "string"},
    "payroll_transactions": {"payroll_id": "bigint", "gross_pay": "decimal(18,4)", "tax_amount": "decimal(18,4)"},
}

HR_SOURCES: tuple[str, ...] = tuple(SOURCE_COLUMNS)

Predicate = Column | str


def _load(spark: SparkSession, location: str | None, name: str) -> DataFrame | None:
    """The source as a DataFrame, or ``None`` when it does not exist."""
    if location is None:
        return spark.table(name) if spark.catalog.tableExists(name) else None
    base = location.rstrip("/")
    for path in (f"{base}/{name}.parquet", f"{base}/{name}"):
        try:
            return spark.read.parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
    return None


def source_exists(spark: SparkSession, location: str | None, name: str) -> bool:
    """True when the source can be read; used to skip or degrade optional targets."""
    return _load(spark, location, name) is not None


def read_source(
    spark: SparkSession,
    location: str | None,
    name: str,
    where: Predicate | None = None,
    required: bool = False,
) -> DataFrame | None:
    """Read one source, applying an optional predicate at the scan.

    Returns ``None`` for an absent optional source and raises for an absent
    required one, so callers can degrade targets instead of failing.
    """
    df = _load(spark, location, name)
    if df is None:
        if required:
            raise FileNotFoundError(f"required source {name!r} is missing")
        return None
    if where is not None:
        df = df.where(F.expr(where) if isinstance(where, str) else where)
    return df


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name in one projection; reject names that collide."""
    seen: dict[str, str] = {}
    for name in df.columns:
        low = name.lower()
        if low in seen:
            raise ValueError(
                f"column names collide after lower-casing: {seen[low]!r} and {name!r} both become {low!r}"
            )
        seen[low] = name
    if all(n == n.lower() for n in df.columns):
        return df
    return df.toDF(*[n.lower() for n in df.columns])


def read_sources(
    spark: SparkSession,
    location: str | None,
    names: Iterable[str] = HR_SOURCES,
    filters: Mapping[str, Predicate] | None = None,
    required: Iterable[str] = ("employees",),
) -> dict[str, DataFrame]:
    """Read a set of sources keyed by short name, filter each at the scan, lower-case names.

    Filters run before the rename, as written against the source's own
    column names. Absent optional sources are left out of the result.
    """
    filters = dict(filters or {})
    required = set(required)
    out: dict[str, DataFrame] = {}
    for name in names:
        short = name.rsplit(".", 1)[-1]
        df = read_source(spark, location, name, filters.get(short, filters.get(name)), name in required or short in required)
        if df is not None:
            out[short] = lowercase_columns(df)
    return out


def trailing_days(date_col: str, run_date: dt.date | str, days: int) -> Column:
    """Rows dated on or after ``run_date - days``, with no upper bound.

    A timestamp column compares with midnight of the bound, so any time of
    that day counts; NULL dates are dropped. The bound is a literal, so the
    predicate reaches the Parquet scan.
    """
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    bound = run_date - dt.timedelta(days=days)
    return F.col(date_col) >= F.lit(bound)


def empty_source(spark: SparkSession, name_or_schema: str | StructType | Mapping[str, str]) -> DataFrame:
    """A typed, empty stand-in for an absent optional source."""
    if isinstance(name_or_schema, str):
        name_or_schema = SOURCE_COLUMNS[name_or_schema]
    if isinstance(name_or_schema, StructType):
        return spark.createDataFrame([], name_or_schema)
    cols = [F.lit(None).cast(t).alias(c) for c, t in name_or_schema.items()]
    return spark.range(0).select(*cols)


def fill_missing_columns(df: DataFrame, columns: Mapping[str, DataType | str]) -> DataFrame:
    """Add each listed column that ``df`` lacks as a typed NULL."""
    present = {c.lower() for c in df.columns}
    missing = {c: F.lit(None).cast(t) for c, t in columns.items() if c.lower() not in present}
    return df.withColumns(missing) if missing else df


def project_columns(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select, rename and derive columns in the given order in one projection."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])

