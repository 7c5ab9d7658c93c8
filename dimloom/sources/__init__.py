"""Reading raw sources: tables or Parquet folders, filters at the scan, CSV, optional sources."""

from dimloom.sources.tables import (
    HR_SOURCES,
    SOURCE_COLUMNS,
    empty_source,
    fill_missing_columns,
    lowercase_columns,
    project_columns,
    read_source,
    read_sources,
    source_exists,
    trailing_days,
)
from dimloom.sources.csv import read_csv_header
from dimloom.sources.schema import check_sources, require_sources

__all__ = [
    "HR_SOURCES",
    "SOURCE_COLUMNS",
    "empty_source",
    "fill_missing_columns",
    "lowercase_columns",
    "project_columns",
    "read_source",
    "read_sources",
    "source_exists",
    "trailing_days",
    "read_csv_header",
    "check_sources",
    "require_sources",
]
