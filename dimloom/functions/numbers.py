"""Numeric casts for hours and money.

Spark rounds half away from zero when it casts to a decimal with fewer
places, so 10.005 gives 10.01 and -1.005 gives -1.01; a double is rounded
from its shortest decimal text, so the double 1.005 also gives 1.01.
``try_cast`` turns overflow and unreadable values into NULL instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from dimloom.functions._col import ColumnOrName, as_col
from dimloom.functions.text import trim_whitespace

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def cast_decimal(c: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """Round a numeric column half away from zero to ``scale`` places; NULL on overflow."""
    return as_col(c).try_cast(DecimalType(precision, scale))


def cast_numeric_safe(c: ColumnOrName, data_type: DataType | str) -> Column:
    """Cast that gives NULL for bad text or overflow rather than raising."""
    return as_col(c).try_cast(data_type)


def parse_decimal_text(c: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """Typed-in numbers: white space stripped, plain decimals only, rounded.

    ``'8'``, ``' 8 '``, ``'-8'`` and ``'2.125'`` (2.13) parse; ``'half'``,
    ``'7,5'``, empty text, NULL and values too large for the type give NULL.
    """
    text = trim_whitespace(c)
    return F.when(text.rlike(PLAIN_DECIMAL_TEXT), text.try_cast(DecimalType(precision, scale)))


def coalesce_zero(c: ColumnOrName, data_type: DataType | str | None = None) -> Column:
    """Replace NULL with a zero of the column's type (or of ``data_type``)."""
    col = as_col(c)
    zero = F.lit(0) if data_type is None else F.lit(0).cast(data_type)
    out = F.coalesce(col, zero)
    return out if data_type is None else out.cast(data_type)


def net_amount(gross: ColumnOrName, tax: ColumnOrName, precision: int = 12, scale: int = 2) -> Column:
    """Gross minus tax, each rounded to cents first; NULL if either is NULL."""
    g = cast_decimal(gross, precision, scale)
    t = cast_decimal(tax, precision, scale)
    return (g - t).try_cast(DecimalType(precision, scale))
