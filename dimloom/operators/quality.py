"""Row validation: tag each row with the first rule it breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_first_failure(df: DataFrame, rules: Sequence[tuple[str, Column]], reason: str = "reason") -> DataFrame:
    """Add ``reason``: the name of the first rule whose condition is true, else NULL.

    Rules are ``(name, broken_when)`` pairs checked in order. A condition
    that evaluates to NULL does not count as broken, so rules should test
    NULLs explicitly. Rows with a NULL reason are clean.
    """
    expr = None
    for name, broken in rules:
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return df.withColumn(reason, expr if expr is not None else F.lit(None).cast("string"))
