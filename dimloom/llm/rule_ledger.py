"""Quality rules kept as a ledger: measure every document once, decide by policy as often as needed.

The ledger stores, per document, its measurements and one bit per failed rule.
A policy is a named, versioned choice of rules; applying one, comparing two or
asking what a rule alone rejects needs only the bits, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.common import WORD, let, words_of

#: Rule name to the condition under which a document fails it. A rule's bit is its place here:
#: append new rules, never reorder, so that stored ledgers stay readable.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines",
    "capitals": "2 * n_capital_runs > n_words",
    "exclamations": "5 * n_exclamations > n_words",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 25 * n_words)",
}

#: Policy version to the rules that reject a document under it.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "capitals", "exclamations"),
    "v2": tuple(RULES),
}


def mask(policy: str) -> int:
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def repeated_window_words(words: Column, window: int = 5) -> Column:
    """How many of ``words`` lie in a run of ``window`` words that occurs twice or more among them."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ranked: Column) -> Column:
        twice = F.filter(
            ranked,
            lambda x, i: F.coalesce(F.get(ranked, i - 1)["hash"] == x["hash"], F.lit(False))
            | F.coalesce(F.get(ranked, i + 1)["hash"] == x["hash"], F.lit(False)),
        )
        return let(F.sort_array(twice["at"]), covered)

    def runs(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ranked, repeated))

    def hashed(codes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(codes) - window),
            lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(window)]),
        )

    codes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= window, 0).otherwise(let(let(codes, hashed), runs))


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of every document, as longs: the columns that :data:`RULES` names.

    Words are :data:`~dimloom.llm.common.WORD`; only lines with a word count.
    NULL and empty texts measure 0 throughout. One row per input row, with only
    ``doc_id`` and the measurements, so clashing input columns don't matter.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measured = F.struct(
        let(
            words_of(text),
            lambda words: F.struct(
                F.size(words).alias("n_words"),
                F.length(F.array_join(words, "")).alias("word_chars"),
                repeated_window_words(words).alias("n_repeat_words"),
            ),
        ).alias("words"),
        let(
            lines,
            lambda found: F.struct(
                F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines")
            ),
        ).alias("lines"),
    )
    counted = docs.select(
        "doc_id",
        measured.alias("m"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).alias("n_capital_runs"),
        F.regexp_count(text, F.lit(r"!")).alias("n_exclamations"),
    ).select("doc_id", "m.words.*", "m.lines.*", "n_symbols", "n_capital_runs", "n_exclamations")
    return counted.select("doc_id", *[F.col(c).cast("long").alias(c) for c in counted.columns[1:]])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, its measurements, and ``failed``: bit ``i`` is set if it fails the ``i``-th rule."""
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0) for bit, fails in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that only it rejects.

    Counts come from the distinct bitmasks, of which there are at most two to
    the number of rules.
    """
    chosen = mask(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(chosen)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.lit(1 << b).alias("bit")) for b, r in enumerate(RULES) if chosen >> b & 1]
    )
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule"),
        )
    )
