"""Checks that sources carry the columns the warehouse reads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from dimloom.sources.tables import SOURCE_COLUMNS

CHECK_SCHEMA = StructType(
    [
        StructField("source_name", StringType()),
        StructField("column_name", StringType()),
        StructField("required", BooleanType()),
        StructField("present", BooleanType()),
        StructField("data_type", StringType()),
    ]
)


def check_sources(
    spark: SparkSession,
    sources: Mapping[str, DataFrame | None],
    needed: Mapping[str, Mapping[str, str]] = SOURCE_COLUMNS,
    required: tuple[str, ...] = ("employees",),
) -> DataFrame:
    """One row per needed column: is it present, and with which type.

    Names compare case-insensitively and extra columns are not reported.
    A missing required source or a missing column of one raises, which
    stops the run before anything is built. Only schemas are inspected, so
    no data is read.
    """
    rows = []
    for source, columns in needed.items():
        df = sources.get(source)
        found = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields} if df is not None else {}
        is_required = source in required
        if is_required and df is None:
            raise ValueError(f"required source {source!r} is missing")
        for column in columns:
            present = column.lower() in found
            if is_required and not present:
                raise ValueError(f"required source {source!r} lacks column {column!r}")
            rows.append((source, column, is_required, present, found.get(column.lower())))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def require_sources(sources: Mapping[str, DataFrame | None], names: tuple[str, ...] = ("employees",)) -> None:
    """Raise when a required source is absent."""
    for name in names:
        if sources.get(name) is None:
            raise ValueError(f"required source {name!r} is missing")
