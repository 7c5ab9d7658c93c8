"""Packing documents into training batches of similar length."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.common import running_total, shuffled, slices_for


def choose_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that give the least padding.

    ``longest`` and ``counts`` describe the bins of a length histogram in
    ascending order. Dynamic programming over (buckets used, last bin covered):
    a bucket pads all its documents to the longest length in its last bin.
    """
    bins = len(longest)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    best = np.full(bins + 1, np.inf)
    best[0] = 0.0
    starts = []
    for _ in range(min(buckets, bins)):
        # cost[j, i]: bins before i as well as they were, bins i..j in one more bucket
        cost = best[None, :bins] + (before[1:, None] - before[None, :bins]) * longest[:, None]
        cost[np.triu_indices(bins, 1)] = np.inf
        starts.append(cost.argmin(axis=1))
        best = np.concatenate([[0.0], cost.min(axis=1)])
    boundaries, last = [], bins
    for start in reversed(starts):
        if last == 0:
            break
        boundaries.append(int(longest[last - 1]))
        last = int(start[last - 1])
    return boundaries[::-1]


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Lengths in bins of at most 1/64 relative width (exact below 128): ``longest`` and ``n`` per bin.

    The number of bins grows with the logarithm of the longest length, so the
    whole histogram fits on the driver whatever the number of documents.
    """
    step = F.expr("shiftleft(1L, greatest(length(bin(__length)) - 7, 0))")
    return (
        docs.select(length.cast("long").alias("__length"))
        .groupBy(F.floor(F.col("__length") / step).alias("__bin"), step.alias("__step"))
        .agg(F.max("__length").alias("longest"), F.count(F.lit(1)).alias("n"))
    )


def pack(docs: DataFrame, length: Column, buckets: int = 16, token_budget: int = 65_536) -> DataFrame:
    """Group documents into batches that hold at most ``token_budget`` tokens once padded.

    Boundaries come from the histogram of all lengths. Inside a bucket,
    documents follow a fixed shuffled order and fill batches of
    ``token_budget // padded_length`` documents, so only a bucket's last batch
    may be short.

    Adds ``length``, ``bucket`` (from 0, by length), ``padded_length`` and
    ``batch`` (from 0 within the bucket), replacing input columns of those
    names, and keeps every row and column. A document longer than the budget is
    never cut: it is a batch of its own. NULL lengths count as 0. An empty table
    gives an empty result.
    """
    sized = docs.withColumn("length", F.coalesce(length, F.lit(0)).cast("long"))
    bins = length_histogram(sized, F.col("length")).orderBy("longest").toPandas()
    boundaries = choose_boundaries(bins["longest"].to_numpy(), bins["n"].to_numpy(), buckets) or [0]
    uppers = F.array(*[F.lit(b).cast("long") for b in boundaries])
    bucketed = (
        sized.withColumn("bucket", F.size(F.filter(uppers, lambda upper: upper < F.col("length"))))
        .withColumn("padded_length", F.get(uppers, F.col("bucket")))
        .withColumn("__place", shuffled("doc_id", "length"))
        .withColumn("__slice", F.floor(F.col("__place") * slices_for(int(bins["n"].sum()))))
    )
    ranked = running_total(bucketed, ["bucket"], "__slice", ["__place", "doc_id"], F.lit(1), "__rank")
    capacity = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.col("padded_length"), F.lit(1))))
    return ranked.withColumn("batch", F.floor(F.col("__rank") / capacity)).drop("__rank", "__place", "__slice")
