"""Phrases whose words occur together far more often than by chance.

Every place in a text starts a suffix, and only its first few words matter. The
places are pointers, sorted by a three-way quicksort that looks at one word at a
time: it splits them into smaller, equal and greater words and takes the equal
ones on to the next word. The size of an equal part is the count of its phrase.
Parts too small to hold a frequent phrase are abandoned, and so are places whose
leading words are rare over all texts: counts of words and pairs, taken first,
keep them from being sent to any task. The rest is dealt out by the three leading
words, so all places of a longer phrase meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.common import hash_bitmap, in_bitmap, shared, small_batches, stored
from dimloom.llm.text_hashes import followed, hashed_words, in_slices, mixed

#: Bytes that end a piece of text, which no phrase crosses: ``. , ; : ! ?`` and line ends.
_ENDS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
_GAPS = _ENDS | np.isin(np.arange(256), [9, 32])
_LEADING = 3
#: Pointers that one task sorts at once.
_HELD = 2_000_000


def _language_key(lang: str | None) -> int:
    return int.from_bytes(blake2b((lang or "").encode(), digest_size=8).digest(), "little")


def numbered_words(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Callable[[int], str]]]:
    """Slices of the texts of ``batch`` (``lang``, ``text``).

    Gives a number for each word, the same wherever that word stands in that
    language; the piece it lies in; the row it comes from; and a function that
    spells the word at a place.
    """
    raws = [(text or "").encode().lower() for text in batch["text"]]
    keys = np.array([_language_key(lang) for lang in batch["lang"]], np.uint64)
    for rows in in_slices(raws):
        raw = b"\n".join(raws[i] for i in rows)
        hashes, starts, ends = hashed_words(raw, _GAPS)
        firsts = np.cumsum([0, *[len(raws[i]) + 1 for i in rows[:-1]]])
        row = np.array(rows)[np.searchsorted(firsts, starts, "right") - 1]
        pieces = np.searchsorted(np.flatnonzero(_ENDS[np.frombuffer(raw, np.uint8)]), starts)
        # 0 is left free to stand for "no word"
        numbers = np.maximum(mixed(hashes ^ keys[row]), np.uint64(1))
        yield numbers, pieces, row, lambda at, raw=raw, starts=starts, ends=ends: raw[starts[at] : ends[at]].decode()


def sort_partitions(words: np.ndarray, times: np.ndarray, least: int, shortest: int) -> list[tuple[int, int, int]]:
    """Multikey quicksort of pointers to rows of ``words``: a row, length and count for each frequent leading phrase.

    ``words`` has one row per suffix and one column per word, 0 after its last;
    ``times`` says how often each occurs. Finds the phrases of at least
    ``shortest`` words that occur ``least`` times or more.
    """
    found, parts = [], [(np.arange(len(words)), 0)]
    while parts:
        pointers, depth = parts.pop()
        if times[pointers].sum() < least:
            continue
        column = words[pointers, depth]
        sample = np.sort(column[:: len(column) // 9 + 1])
        pivot = sample[len(sample) // 2]
        parts += [(pointers[column < pivot], depth), (pointers[column > pivot], depth)]
        equal = pointers[column == pivot]
        count = int(times[equal].sum())
        if pivot and count >= least:
            if depth + 1 >= shortest:
                found.append((int(equal[0]), depth + 1, count))
            if depth + 1 < words.shape[1]:
                parts.append((equal, depth + 1))
    return found


def _word_counts(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``word``, ``spelling``, ``n`` for the frequent words; the row without a word counts all of ``lang``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            langs = batch["lang"].to_numpy()
            for numbers, _, row, spell in numbered_words(batch):
                found, first, times = np.unique(numbers, return_index=True, return_counts=True)
                spellings = [spell(at) for at in first]
                yield pd.DataFrame(
                    {"lang": langs[row[first]], "word": found.view(np.int64), "spelling": spellings, "n": times}
                )
                totals = pd.Series(np.bincount(row, minlength=len(langs))).groupby(langs).sum()
                yield pd.DataFrame({"lang": totals.index, "word": None, "spelling": None, "n": totals.to_numpy()})

    rows = texts.mapInPandas(counted, "lang string, word long, spelling string, n long")
    grouped = rows.groupBy("lang", "word").agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n"))
    return stored(grouped.where(F.col("word").isNull() | (F.col("n") >= least)), "word-counts")


def _pair_counts(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``a``, ``b``, ``n``: frequent pairs of neighbouring words."""
    with shared(texts.sparkSession, hash_bitmap(words, "word")) as frequent:

        def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for numbers, pieces, _, _ in numbered_words(batch):
                    known = in_bitmap(frequent.value, numbers)
                    at = np.flatnonzero(known[:-1] & known[1:] & (pieces[:-1] == pieces[1:]))
                    _, first, times = np.unique(followed(numbers[at], numbers[at + 1]), return_index=True, return_counts=True)
                    at, ids = at[first], numbers.view(np.int64)
                    yield pd.DataFrame({"a": ids[at], "b": ids[at + 1], "n": times})

        rows = texts.mapInPandas(counted, "a long, b long, n long")
        return stored(rows.groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "pair-counts")


def _long_counts(texts: DataFrame, pairs: DataFrame, least: int, longest: int) -> DataFrame:
    """``words``, ``n``: frequent phrases of three words or more, counted by sorting the places where they may start."""
    columns = [f"w{i}" for i in range(longest)]
    schema = ", ".join(f"{c} long" for c in columns) + ", n long"
    places = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def pair_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (batch[c].to_numpy(np.int64).view(np.uint64) for c in "ab")
            yield pd.DataFrame({"hash": followed(a, b).view(np.int64)})

    with shared(texts.sparkSession, hash_bitmap(pairs.mapInPandas(pair_hashes, "hash long"), "hash")) as frequent:

        def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for numbers, pieces, _, _ in numbered_words(batch):
                    linked = in_bitmap(frequent.value, followed(numbers[:-1], numbers[1:])) & (pieces[:-1] == pieces[1:])
                    linked = np.r_[linked, np.zeros(longest, bool)]
                    numbers = np.r_[numbers, np.zeros(longest, np.uint64)]
                    at = np.flatnonzero(linked[:-1] & linked[1:])
                    rows, going, key = [numbers[at], numbers[at + 1]], linked[at], followed(numbers[at], numbers[at + 1])
                    for i in range(2, longest):
                        going = going & linked[at + i - 1]
                        rows.append(np.where(going, numbers[at + i], np.uint64(0)))
                        key = followed(key, rows[-1])
                    _, first, times = np.unique(key, return_index=True, return_counts=True)
                    yield pd.DataFrame({c: r[first].view(np.int64) for c, r in zip(columns, rows)} | {"n": times})

        def sorted_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            def phrases(held: list[pd.DataFrame], least: int) -> pd.DataFrame:
                rows = pd.concat(held)
                words = rows[columns].to_numpy(np.int64).view(np.uint64)
                found = sort_partitions(words, rows["n"].to_numpy(), least, _LEADING)
                lists = [words[row, :length].view(np.int64) for row, length, _ in found]
                # a part may hold no frequent phrase, and an empty column needs its type
                return pd.DataFrame({"words": pd.Series(lists, dtype=object), "n": [n for _, _, n in found]})

            held, n, whole = [], 0, True
            for batch in batches:
                held.append(batch)
                n += len(batch)
                if n > _HELD:
                    # more places than fit at once: what is rare here may be frequent with those to come
                    yield phrases(held, 1)
                    held, n, whole = [], 0, False
            if n:
                yield phrases(held, least if whole else 1)

        dealt = texts.mapInPandas(suffixes, schema).repartition(places // 1_000_000 + 1, *columns[:_LEADING])
        found = dealt.mapInPandas(sorted_parts, "words array<long>, n long")
        return stored(found.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-counts")


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``lang``, its ``total`` of words, and the ``score``, ``l`` and ``r`` of its weakest cut to each phrase."""
    length = F.size("words")
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    first = counts.select(F.col("words").alias("first"), F.col("n").alias("l"), "lang")
    rest = counts.select(F.col("words").alias("rest"), F.col("n").alias("r"))
    # only single words carry their language, and every phrase has a cut after its first word
    grouped = (
        cuts.withColumn("first", F.slice("words", F.lit(1), F.col("k")))
        .withColumn("rest", F.slice("words", F.col("k") + 1, length - F.col("k")))
        .join(first, "first")
        .join(rest, "rest")
        .groupBy("words", "a")
        .agg(F.max("lang").alias("lang"), F.collect_list(F.struct("k", "l", "r")).alias("cuts"))
    )
    score = """array_min(transform(cuts, c -> struct(
        (1000 * cast(a as decimal(20, 0)) * cast(total as decimal(20, 0)))
            div (cast(c.l as decimal(19, 0)) * cast(c.r as decimal(19, 0))) as score,
        c.k as k, c.l as l, c.r as r)))"""
    return grouped.join(totals, "lang").withColumn("cut", F.expr(score)).select("lang", "words", "a", "total", "cut.*")


def _standing_alone(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that no longer phrase holds in at least ``percent`` hundredths of their places."""
    length = F.size("words")
    parts = F.flatten(
        F.transform(
            F.sequence(F.lit(2), length - 1),
            lambda size: F.transform(F.sequence(F.lit(1), length - size + 1), lambda at: F.slice("words", at, size)),
        )
    )
    inside = phrases.where(length > 2).select(F.explode(parts).alias("words"), "n").groupBy("words")
    held = phrases.join(inside.agg(F.max("n").alias("within")), "words", "left")
    return held.where(F.col("within").isNull() | (100 * F.col("within") < percent * F.col("n"))).drop("within")


def mine_phrases(docs: DataFrame, longest: int = 5, least: int = 100, percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    A phrase has 2 to ``longest`` neighbouring words with no ``. , ; : ! ?`` or
    line end between them, and occurs ``least`` times or more, overlaps included.
    A-Z count as a-z. Cut in two, its score is 1000 times how often it occurs
    over how often it would if both parts fell independently, rounded down; the
    weakest cut counts, and of equal ones the first. Phrases are left out if a
    longer one holds them in at least ``percent`` hundredths of their places.

    Returns ``lang``, ``rank`` (from 1; by score, then count, then text),
    ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of its parts), ``n``
    (all words of the language) and ``score``. All counts cover all texts.
    NULL languages form the language ``und``. NULL and empty texts have no words,
    repeated rows each count, and an empty table gives an empty result. Columns
    other than ``text`` and ``lang`` are not read.
    """
    if longest < _LEADING:
        raise ValueError(f"longest must be at least {_LEADING}")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    with small_batches(docs.sparkSession):
        counted = _word_counts(texts, least)
        words = counted.where("word is not null")
        pairs = _pair_counts(texts, words, least)
        longer = _long_counts(texts, pairs, least, longest)
    phrases = longer.union(pairs.select(F.array("a", "b"), "n"))
    counts = words.select(F.array("word").alias("words"), "n", "lang").union(phrases.withColumn("lang", F.lit(None)))
    totals = counted.where("word is null").select("lang", F.col("n").alias("total"))
    scored = _scored(_standing_alone(phrases, percent), counts, totals)
    # phrases that tie at the end of the list all stay until their texts can order them
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    chosen = stored(scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top), "best-phrases")
    spelled = (
        chosen.select("words", F.posexplode("words").alias("at", "word"))
        .join(words.select("word", "spelling"), "word")
        .groupBy("words")
        .agg(F.array_sort(F.collect_list(F.struct("at", "spelling"))).alias("parts"))
        .select("words", F.array_join("parts.spelling", " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        chosen.join(spelled, "words")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )
