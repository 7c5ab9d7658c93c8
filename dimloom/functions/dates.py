"""Dates from text and timestamps, and integer date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from dimloom.functions._col import ColumnOrName, as_col

# A date is accepted only as yyyy-MM-dd at the start of the text, optionally
# followed by a space or a 'T' and a time of day.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?( ?(Z|UTC|[+-][0-9]{2}(:?[0-9]{2})?))?)?$"


def parse_date_text(c: ColumnOrName) -> Column:
    """Strict text-to-date: a valid calendar date yyyy-MM-dd, else NULL.

    ``2019-05-01 00:00:00`` and ``2019-05-01T08:00`` give 2019-05-01;
    ``31/12/1985``, ``19851231``, ``1987-02-30``, ``2019-05-01 tbd``, ``tbd``
    and empty text give NULL. Never raises, whatever the ANSI setting.
    """
    text = as_col(c)
    return F.when(
        text.rlike(ISO_DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    ).cast(DateType())


def cast_date(c: ColumnOrName, data_type=None) -> Column:
    """Reduce a date-like column to a date.

    Timestamps keep their calendar day (no time-zone shift for
    ``timestamp_ntz``), dates pass through, and text is parsed strictly by
    :func:`parse_date_text`. ``data_type`` is the column's Spark type; when it
    is omitted the column is treated as text.
    """
    col = as_col(c)
    if data_type is None or isinstance(data_type, StringType):
        return parse_date_text(col)
    if isinstance(data_type, DateType):
        return col
    return F.to_date(col)


def date_key(c: ColumnOrName) -> Column:
    """Encode a date as the integer yyyyMMdd (2024-02-10 gives 20240210)."""
    d = as_col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(as_col(c), "month")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal: wall-clock time, independent of the session time zone.

    Use it to compare with ``timestamp_ntz`` columns; a Python ``datetime``
    literal would be a zoned timestamp and shift with the session's zone.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
