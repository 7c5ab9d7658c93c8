"""Connected groups of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.common import stored


def _settled(edges: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` only, which in turn hangs under nothing."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    loose = ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("n"), F.max("up").alias("up"))
    return loose.where("up = 1 and n > 1").agg(F.count(F.lit(1))).first()[0] == 0


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for the nodes of ``edges`` that reach a smaller one.

    ``edges`` has two columns of nodes. Alternates two steps that hang neighbours
    under the smallest node near them, until all hang right under their
    component. Both are joins and grouped minima, so no node's neighbours are
    ever gathered in one place.
    """
    one, other = edges.columns
    edges = edges.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).where("a <> b")
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("u")).select("a", "b", "m")
        edges = stored(
            small.select("a", F.col("m").alias("b")).union(small.select("b", "m").where("b <> m")).distinct(), "groups"
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
