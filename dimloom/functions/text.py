"""Text cleansing.

Source text arrives padded and in any case. Only the ASCII space (U+0020)
counts as padding for names and titles: tabs and non-breaking spaces are
data and are kept, so a value never changes more than the rule says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimloom.functions._col import ColumnOrName, as_col


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip U+0020 spaces at both ends; other white space stays."""
    return F.trim(as_col(c))


def trim_whitespace(c: ColumnOrName) -> Column:
    """Strip any ASCII white space (space, tab, CR, LF, FF, VT) at both ends."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def clean_trim(c: ColumnOrName) -> Column:
    """Names and titles: spaces stripped at both ends, case kept."""
    return trim_spaces(c)


def clean_upper(c: ColumnOrName) -> Column:
    """Upper-case without trimming."""
    return F.upper(as_col(c))


def clean_lower(c: ColumnOrName) -> Column:
    """Lower-case (Unicode) without trimming."""
    return F.lower(as_col(c))


def clean_initcap(c: ColumnOrName) -> Column:
    """Title case split at U+0020 only: first character of each piece upper, rest lower.

    ``new YORK`` gives ``New York``, ``winston-salem`` gives ``Winston-salem``
    and a leading tab blocks the capital of its word. The text is not trimmed.
    """
    return F.initcap(as_col(c))


def clean_trim_upper(c: ColumnOrName) -> Column:
    """Codes such as gender: spaces stripped, then upper-cased."""
    return F.upper(trim_spaces(c))


def clean_trim_lower(c: ColumnOrName) -> Column:
    """Emails and labels: spaces stripped, then lower-cased."""
    return F.lower(trim_spaces(c))
