"""dimloom: build and load a dimensional HR warehouse with Spark DataFrames.

The library is a set of composable ``DataFrame -> DataFrame`` and
``Column -> Column`` functions (cleansing, keys, deduplication, lookup,
salted and as-of joins, upserts and fact appends) plus the warehouse that
is composed from them: five dimensions and two facts built from ten raw
HR source tables.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming", "jobs"]
