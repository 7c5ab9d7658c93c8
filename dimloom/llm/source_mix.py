"""Mixing sources to target weights with a low-discrepancy schedule of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.common import running_total, shuffled, slices_for, stored, word_count

#: Fractional part of the golden ratio: its multiples fill [0, 1) evenly at every length.
GOLDEN = 0.6180339887498949


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: ``cycle`` repeated over the sources by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, (place % len(cycle)).cast("int")))


def share_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` times all sizes split by ``weight``, no source above ``most`` times its size.

    What a full source can't take is shared among the others by weight, again
    and again. That ends at one common level of words per weight, found here by
    taking sources in the order in which they fill up. One row per source.
    """
    cap, everything = F.col("source_size") * most, Window.partitionBy(F.lit(1))
    filling = everything.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = sources.withColumn("__level", left / weight_left).withColumn(
        "__open", F.col("__level") * F.col("weight") < cap
    )
    level = F.min(F.when(F.col("__open"), F.struct(cap / F.col("weight"), F.col("__level")))).over(everything)["__level"]
    return levelled.withColumn("target", F.least(cap, F.coalesce(level * F.col("weight"), cap))).drop("__level", "__open")


def _golden(number: Column) -> Column:
    """The ``number``-th point of the golden-ratio sequence in [0, 1)."""
    return number * F.lit(GOLDEN) % 1.0


def source_blocks(sources: DataFrame, block: int) -> DataFrame:
    """The blocks of each source: ``turn`` in which slots take them, and their words in a ``full`` and the ``last`` round.

    Blocks take turns in the order of their golden points, so whatever part of a
    source the last round still needs is spread evenly over it. Its last block is
    cut to the words still missing.
    """
    words = F.round("target").cast("long")
    size = F.least(F.lit(block), F.col("source_size") - F.col("block") * block)
    order = Window.partitionBy("source").orderBy("point", "block")
    missing = F.col("rest") - F.coalesce(F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        sources.where((F.col("source_size") > 0) & (words > 0))
        .select(
            "source",
            "source_size",
            F.floor(words / F.col("source_size")).alias("rounds"),
            (words % F.col("source_size")).alias("rest"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("source_size") / block) - 1)).alias("block"),
        )
        .withColumn("full", size)
        .withColumn("point", _golden(F.col("block")))
        .withColumn("turn", F.row_number().over(order) - 1)
        .withColumn("last", F.greatest(F.lit(0), F.least("full", missing)))
        .select("source", "rounds", "block", "turn", "full", "last")
    )


def schedule(sources: DataFrame, block: int) -> DataFrame:
    """The training order: each slot's ``place``, its ``source``, and the ``block`` of it that it takes.

    Point after point of the golden-ratio sequence falls into one of the shares
    that the sources hold of [0, 1), which says whose turn it is; every stretch of
    the schedule thus holds the sources near their shares. A source's slots are
    ranked and take its blocks in turn, starting over after the last, until they
    hold its target to the word: ``words`` says how many words from the block's
    start on the slot takes. Gaps between the points are less than twice their
    mean, so twice as many points as slots give every source all of its slots.
    """
    blocks = source_blocks(sources, block)
    needed = blocks.groupBy("source").agg(
        F.count(F.lit(1)).alias("blocks"),
        (F.max("rounds") * F.count(F.lit(1)) + F.count_if(F.col("last") > 0)).alias("slots"),
    )
    everything = Window.partitionBy(F.lit(1))
    before = everything.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("slots").over(before), F.lit(0)) / F.sum("slots").over(everything)
    shares = needed.select(start.alias("at"), F.lit(-1).cast("long").alias("place"), F.struct("source", "blocks", "slots").alias("own"))
    total = needed.agg(F.sum("slots").alias("slots")).where("slots > 0")
    points = total.select(F.explode(F.sequence(F.lit(0).cast("long"), 2 * F.col("slots") - 1)).alias("place"))
    points = points.select(_golden(F.col("place")).alias("at"), "place", F.lit(None).alias("own"))
    # the share that a point falls into is the last one that starts at or before it
    fallen = F.last("own", ignorenulls=True).over(everything.orderBy("at", "place"))
    slots = (
        shares.union(points)
        .withColumn("own", fallen)
        .where("place >= 0")
        .select("place", "own.*")
        .withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy("place")) - 1)
        .where(F.col("rank") < F.col("slots"))
        .select("place", F.col("source").alias("__source"), "blocks", "rank")
    )
    taken = (F.col("rank") % F.col("blocks") == F.col("turn")) & F.col("__source").eqNullSafe(F.col("source"))
    words = F.when(F.col("rank") < F.col("rounds") * F.col("blocks"), F.col("full")).otherwise(F.col("last"))
    return slots.join(blocks, taken).select("place", "source", "block", words.cast("long").alias("words"))


def mix_sources(
    docs: DataFrame,
    cycle: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    max_slots: int = 1 << 18,
) -> DataFrame:
    """Mix documents so that their sources meet target weights, repeating or skipping words as needed.

    Each source's documents are laid end to end in a fixed shuffled order and cut
    into blocks of equal words; :func:`schedule` says which blocks the mix takes,
    and how often. Blocks are sized for about ``max_slots`` slots, but each source
    meets its own target to the word whatever the block size. Sizes are words.

    Returns one row per input row: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (of its source) and ``taken``, the words the mix
    takes from it, repeats counted, never above ``most`` times its size.

    NULL and empty texts have size 0 and give nothing. NULL sources form one
    source. Repeated rows each count. An empty table gives an empty result.
    Columns other than ``doc_id``, ``text`` and ``source`` are not read.
    """
    sized = stored(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), shuffled("doc_id", "text").alias("__place")
        ).withColumn("__row", F.monotonically_increasing_id()),
        "mix-sizes",
    )
    rows, words = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    block = max(1, -(-int(words * share) // max_slots))
    sources = share_targets(
        cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), cycle), share, most
    )
    sources = stored(sources, "mix-targets")
    taken_blocks = (
        schedule(sources, block)
        .groupBy("source", "block", "words")
        .agg(F.count(F.lit(1)).alias("__times"))
        .withColumnRenamed("source", "__source")
    )
    laid = running_total(
        sized.where("size > 0").withColumn("__slice", F.floor(F.col("__place") * slices_for(rows))),
        ["source"],
        "__slice",
        ["__place", "doc_id", "__row"],
        F.col("size"),
        "__start",
    )
    end = F.col("__start") + F.col("size")
    pieces = laid.select(
        "__row",
        "source",
        "__start",
        end.alias("__end"),
        F.explode(F.sequence(F.floor(F.col("__start") / block), F.floor((end - 1) / block))).alias("__block"),
    )
    overlap = F.least(F.col("__end"), F.col("__block") * block + F.col("words")) - F.greatest(
        F.col("__start"), F.col("__block") * block
    )
    taken = (
        pieces.join(taken_blocks, (F.col("__block") == F.col("block")) & F.col("source").eqNullSafe(F.col("__source")))
        .groupBy("__row")
        .agg(F.sum(F.greatest(overlap, F.lit(0)) * F.col("__times")).alias("taken"))
    )
    known = sources.select(F.col("source").alias("__source"), "source_size", "target")
    return (
        sized.join(known, F.col("source").eqNullSafe(F.col("__source")))
        .join(taken, "__row", "left")
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        )
    )


def apply_mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each repeated as often as the mix takes it (to the nearest whole copy).

    Keeps the columns of ``docs``. Documents that the mix takes less than half
    of are left out, which is how a source above its weight shrinks.
    """
    mixed = mix_sources(docs, **settings).where("size > 0")
    copies = mixed.groupBy(F.col("doc_id").alias("id")).agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies"))
    # as one value, the input's columns can't clash with those of the join
    whole = docs.where(word_count(F.col("text")) > 0).select(F.struct("*").alias("doc"))
    return (
        whole.join(copies.where("copies > 0"), F.col("doc.doc_id").eqNullSafe(F.col("id")))
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc.*")
    )
