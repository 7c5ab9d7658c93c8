"""Hash keys for dimensions and facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimloom.functions._col import ColumnOrName, as_col


def hash_key(c: ColumnOrName) -> Column:
    """Lower-case hex SHA-256 of a natural key's text (an id's decimal text).

    NULL gives NULL, so an unknown key never collides with a real one.
    """
    return F.sha2(as_col(c).cast("string"), 256)


def hash_key_composite(*cols: ColumnOrName) -> Column:
    """SHA-256 of the JSON array of the values as strings, e.g. ``["1","2024-01-05"]``.

    The array keeps field boundaries (``('ab','c')`` differs from
    ``('a','bc')``) and NULL positions (written ``null``), and the key itself
    is never NULL. Dates are written yyyy-MM-dd.
    """
    if not cols:
        raise ValueError("hash_key_composite needs at least one column")
    parts = [as_col(c).cast("string") for c in cols]
    return F.sha2(F.to_json(F.array(*parts)), 256)
