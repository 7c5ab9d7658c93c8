"""Exact similarity join of documents on their sets of word n-grams, down to connected groups.

Documents and n-grams form a sparse incidence matrix; its product with its own
transpose holds the overlap of every two documents. Only the entries that can
reach the threshold are computed. The columns are first cut to each document's
prefix: its rarest n-grams, just enough that two similar documents must share
one. The rest is multiplied in blocks of a few rows per column. A pair is
discarded if its documents are already in one group, or if their sizes and the
places of the shared n-gram rule the threshold out. Short sketches of the sets
then rule out nearly all other unlike pairs, so that whole sets are compared for
few pairs besides the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from dimloom.llm.common import hash_bitmap, in_bitmap, kept_during, shared, small_batches, stored
from dimloom.llm.groups import components
from dimloom.llm.text_hashes import followed, hashed_words, mixed

#: An n-gram too rare to have been counted ranks as if it occurred this often at most.
_UNCOUNTED = 32
#: Hashes that a worker holds before it counts them.
_HELD = 1 << 21


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, with A-Z in lower case."""
    return hashed_words((text or "").encode().lower())[0]


def shingles(words: np.ndarray, size: int, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Distinct n-grams of ``size`` words, and the smallest of ``counts`` in each.

    With fewer words, the whole sequence is one n-gram; without words there is none.
    """
    if not len(words):
        return words, counts
    width = min(size, len(words))
    at = len(words) - width + 1
    total = np.full(at, width, np.uint64)
    rarest = None if counts is None else counts[:at]
    for i in range(width):
        total = followed(total, words[i : i + at])
        rarest = None if counts is None else np.minimum(rarest, counts[i : i + at])
    found, first = np.unique(total, return_index=True)
    return found, None if counts is None else rarest[first]


def set_key(found: np.ndarray) -> int | None:
    """One number for a set of n-grams: documents with equal sets are one node."""
    if not len(found):
        return None
    total = followed(np.zeros(len(found), np.uint64), found).sum() + np.uint64(len(found))
    return int(mixed(np.array([total]))[0].view(np.int64))


def sketch(found: np.ndarray) -> bytes:
    """About one bit for each n-gram of a set: whether an odd number of them falls into that slot."""
    slots = 64 << (max(len(found) - 1, 0) // 64).bit_length()
    odd = np.bincount((found & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """A lower bound, from their sketches, on how many n-grams are in only one of two sets."""
    short, long = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short))) ^ short).sum())


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """One pass over all texts: a row per document (node, size and sketch) and rows of word and n-gram counts."""
    columns = ["doc_id", "node", "n", "word", "sketch"]

    def profiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0

        def counted() -> pd.DataFrame:
            words, times = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
            # what is seen once here stays at the rare end of the order
            return pd.DataFrame({"word": words[times > 1].view(np.int64), "n": times[times > 1]})

        for batch in batches:
            nodes, sizes, sketches = [], [], []
            for text in batch["text"]:
                words = word_hashes(text)
                found, _ = shingles(words, size)
                nodes.append(set_key(found))
                sizes.append(len(found))
                sketches.append(sketch(found))
                held += [words, found]
                n += len(words) + len(found)
            rows = {"doc_id": batch["doc_id"], "node": pd.array(nodes, "Int64"), "n": sizes, "word": None, "sketch": sketches}
            yield pd.DataFrame(rows)
            if n > _HELD:
                yield counted().reindex(columns=columns)
                held, n = [], 0
        yield counted().reindex(columns=columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInPandas(profiled, f"doc_id {kind}, node long, n long, word long, sketch binary")
    with small_batches(docs.sparkSession):
        return stored(found, "profiles")


@contextmanager
def _prefixes(docs: DataFrame, size: int, percent: int, common: pd.DataFrame) -> Iterator[DataFrame]:
    """``node``, ``n``, ``tokens``: the n-grams among which two similar documents must share one, in order.

    Every document orders its n-grams alike, by their count in the corpus if
    they are common, else by the count of their rarest word if that is small, and
    then by hash. Passages that many documents share thus come last.
    """
    common = common.sort_values("word")
    spark = docs.sparkSession

    def prefixed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, times = known.value

        def count(hashes: np.ndarray) -> np.ndarray:
            if not len(keys):
                return np.zeros(len(hashes), np.int64)
            at = np.minimum(np.searchsorted(keys, hashes.view(np.int64)), len(keys) - 1)
            return np.where(keys[at] == hashes.view(np.int64), times[at], 0)

        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = word_hashes(text)
                if not len(words):
                    continue
                found, rarest = shingles(words, size, count(words))
                own = count(found)
                rarest = np.where(own > 0, own, np.minimum(rarest, _UNCOUNTED))
                length = len(found) - (percent * len(found) + 99) // 100 + 1
                rows.append((set_key(found), len(found), found[np.lexsort((found, rarest))[:length]].view(np.int64)))
            yield pd.DataFrame(rows, columns=["node", "n", "tokens"])

    with small_batches(spark), shared(spark, (common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64))) as known:
        found = docs.select("text").mapInPandas(prefixed, "node long, n int, tokens array<long>")
        with kept_during(found, "prefixes") as prefixes:
            yield prefixes


def _shared_entries(prefixes: DataFrame) -> DataFrame:
    """``token``, ``node``, ``n``, ``place`` for the prefix n-grams that two or more different sets hold.

    ``place`` is the number of n-grams that come before it in the set's order.
    """
    exploded = prefixes.select("node", F.explode("tokens").alias("token"))
    lists = exploded.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                tokens, lengths = np.concatenate(batch["tokens"].to_list()), batch["tokens"].map(len)
                again = in_bitmap(repeated.value, tokens)
                rows = {c: np.repeat(batch[c].to_numpy(), lengths)[again] for c in ("node", "n")}
                places = np.concatenate([np.arange(length) for length in lengths])
                yield pd.DataFrame({"token": tokens[again], **rows, "place": places[again]})

    with shared(prefixes.sparkSession, hash_bitmap(lists, "token")) as repeated:
        return stored(prefixes.mapInPandas(chosen, "token long, node long, n int, place int").distinct(), "entries")


@contextmanager
def _sets(docs: DataFrame, size: int, ids: DataFrame) -> Iterator[DataFrame]:
    """``node``, ``n``, ``grams``: the whole n-gram sets of the documents in ``ids``, one per node."""
    spark = docs.sparkSession

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"][in_bitmap(wanted.value, batch["hash"].to_numpy(np.int64))]
            found = [shingles(word_hashes(text), size)[0] for text in texts]
            rows = [(set_key(s), len(s), s.view(np.int64)) for s in found if len(s)]
            yield pd.DataFrame(rows, columns=["node", "n", "grams"])

    hashed = docs.select(F.xxhash64("doc_id").alias("hash"), "text")
    wanted_ids = hash_bitmap(ids.select(F.xxhash64("doc_id").alias("hash")), "hash")
    with small_batches(spark), shared(spark, wanted_ids) as wanted:
        # not stored: both joins of a comparison then share the one shuffle that drops repeated nodes
        yield hashed.mapInPandas(gathered, "node long, n int, grams array<long>").dropDuplicates(["node"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose n-gram sets reach the threshold."""

    def of(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("grams").alias(f"grams_{name}"))

    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    both = F.col("n_a") + F.col("n_b") - shared
    return pairs.join(of("b"), "b").join(of("a"), "a").where(100 * shared >= percent * both).select("a", "b")


def _block(entries: DataFrame, block: int) -> DataFrame:
    """The first ``block`` documents in each n-gram's list."""
    rank = F.row_number().over(Window.partitionBy("token").orderBy("node"))
    return (
        entries.withColumn("rank", rank)
        .where(F.col("rank") <= block)
        .select("token", F.col("node").alias("a"), *[F.col(c).alias(f"{c}_a") for c in ("n", "place")], _group().alias("group_a"))
    )


def _without(entries: DataFrame, rows: DataFrame) -> DataFrame:
    return entries.join(rows.select("token", F.col("a").alias("node")), ["token", "node"], "left_anti")


def _close(difference: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with ``sizes`` n-grams in all can reach the threshold if ``difference`` are in only one of them."""
    return (100 + percent) * difference <= (100 - percent) * sizes


def _met(entries: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of a block row and a member of its list that may be similar and aren't in one group yet.

    What comes before the first n-gram that two sets share is in one of them
    only, and they share at most what is left of the smaller rest. A similar
    pair passes at that n-gram, whatever it does at later ones.
    """
    shift = F.abs(F.col("n") - F.col("n_a") - F.col("place") + F.col("place_a"))
    fits = _close(F.col("place") + F.col("place_a") + shift, F.col("n") + F.col("n_a"), percent)
    met = entries.withColumn("group", _group()).join(rows, "token")
    return met.where((F.col("a") < F.col("node")) & (F.col("group") != F.col("group_a")) & fits).select(
        "a", F.col("node").alias("b")
    )


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs`` whose sketches don't rule the threshold out."""

    @pandas_udf("long")
    def difference(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([least_difference(*both) for both in zip(one, other)], dtype="int64")

    def of(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    sets = nodes.where("node is not null").select("node", "n", "sketch").dropDuplicates(["node"])
    both = pairs.distinct().join(of("b"), "b").join(of("a"), "a")
    return both.where(_close(difference("sketch_a", "sketch_b"), F.col("n_a") + F.col("n_b"), percent)).select("a", "b")


def _split_lists(entries: DataFrame, grouped: DataFrame) -> DataFrame:
    """Entries with their group so far, without the lists that lie in one group altogether."""
    current = entries.drop("component").join(grouped, "node", "left")
    split = current.groupBy("token").agg(F.min(_group()).alias("x"), F.max(_group()).alias("y")).where("x < y")
    return current.join(split, "token", "left_semi")


def _group() -> Column:
    return F.coalesce("component", "node")


def _both(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


def group_similar(docs: DataFrame, size: int = 5, percent: int = 80, block: int = 8) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar n-gram sets.

    Two documents are linked if their distinct ``size``-word n-grams overlap in
    at least ``percent`` hundredths of their union. Every link between different
    texts is either found or joins two documents already in one group.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` of its group. NULL, empty and blank
    texts have no n-grams and stay alone. Repeated rows share a group. Other
    columns are not read. N-grams are compared by 64-bit hashes.
    """
    profiles = _profiles(docs, size)
    nodes = profiles.where("word is null").select("doc_id", "node", "n", "sketch")
    counts = profiles.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
    # the bound on what is broadcast: at most 2**22 of them can be this frequent
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counts.where(F.col("n") * (1 << 22) >= total).toArrow().to_pandas()

    with _prefixes(docs, size, percent, common) as prefixes:
        entries = _shared_entries(prefixes)
    lists = entries.groupBy("token").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    entries = stored(entries.join(lists, "token").withColumn("component", F.lit(None).cast("long")), "entries")

    def links(pairs: DataFrame) -> DataFrame:
        ids = _both(pairs).distinct().join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        with _sets(docs, size, ids) as sets:
            return stored(_similar(pairs, sets, percent), "links")

    # one partner for each document settles most groups, so few of the other pairs need looking at
    met = _plausible(_met(entries, _block(entries, 1), percent), nodes, percent)
    grouped = components(links(stored(met.groupBy("b").agg(F.min("a").alias("a")), "pairs")))

    entries = stored(_split_lists(entries, grouped), "entries")
    rows = _block(entries, block)
    pairs = stored(_plausible(_met(entries, rows, percent), nodes, percent), "pairs")
    # the rest of the lists that are longer than one block
    entries = stored(_without(entries.where(F.col("members") > block), rows), "entries")
    grouped = components(links(pairs).union(grouped))
    while not entries.isEmpty():
        entries = stored(_split_lists(entries, grouped), "entries")
        block *= 16
        rows = _block(entries, block)
        pairs = stored(_plausible(_met(entries, rows, percent), nodes, percent), "pairs")
        grouped = components(links(pairs).union(grouped))
        entries = stored(_without(entries, rows), "entries")

    members = nodes.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents of ``docs`` with one left of each group: that with the smallest ``doc_id``.

    Keeps all columns. Rows that repeat both the id and the text of the one that
    stays go too. Rows with a NULL id can't be told apart: they go only if every
    one of them has a group with an id.
    """
    grouped = group_similar(docs, size, percent)
    staying = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keys = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.col("doc_id").isNull().alias("unnamed")]
    # as one value, the input's columns can't clash with those of the join
    whole = docs.select(F.struct("*").alias("doc"), *keys, F.xxhash64("text").alias("text_key"))
    kept = whole.join(staying.select(*keys).distinct(), ["id", "unnamed"], "left_semi")
    return kept.dropDuplicates(["id", "unnamed", "text_key"]).select("doc.*")
