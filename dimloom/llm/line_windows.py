"""Line deduplication: passages of three or more lines that occurred before are removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.common import WORD, let


def repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Positions of lines that lie in a repeated window: ``doc_id``, ``__text_key``, ``positions``.

    Only lines with a word count; a window is ``window`` such lines in a row,
    compared without white space at either end. Of equal windows, the first by
    (``doc_id``, position) stays, NULL ids coming last; every other one marks all its lines.
    """
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line"))
    )
    wordy = F.filter(lines, lambda x: x["line"].rlike(WORD))
    hashed = F.transform(
        wordy, lambda x: F.struct(x["at"].alias("at"), F.md5(F.btrim(x["line"], F.lit(" \t\x0b\f\r"))).alias("line"))
    )
    windows = let(
        hashed,
        lambda found: F.when(
            F.size(found) >= window,
            F.transform(
                F.sequence(F.lit(1), F.size(found) - (window - 1)),
                lambda i: F.struct(
                    F.unhex(F.md5(F.concat_ws(" ", F.slice(found, i, window)["line"]))).alias("key"),
                    F.slice(found, i, window)["at"].alias("at"),
                ),
            ),
        ),
    )
    spread = docs.select("doc_id", F.xxhash64("text").alias("__text_key"), F.explode(windows).alias("__w")).select(
        "doc_id", "__text_key", F.col("__w.key").alias("key"), F.col("__w.at").alias("at")
    )
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("__text_key"), F.get("at", F.lit(0)).alias("at"))
    repeated = (
        spread.groupBy("key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n")
    )
    later = spread.join(repeated, "key").where(~place.eqNullSafe(F.col("first")))
    return (
        later.select("doc_id", "__text_key", F.explode("at").alias("at"))
        .groupBy("doc_id", "__text_key")
        .agg(F.collect_set("at").alias("positions"))
    )


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """``docs`` with the lines of repeated passages taken out of ``text``.

    Overlapping windows merge, so a repeated passage of any length goes as a
    whole. Adds ``n_lines`` and ``n_removed`` (lines with a word before, and
    lines taken out), replacing input columns of those names.

    Texts of fewer than ``window`` lines with a word have no window and stay as
    they are, as do NULL and empty texts. Rows that repeat both ``doc_id`` and
    ``text`` count as one document and get the same result.
    """
    marks = repeated_lines(docs, window).select(
        F.col("doc_id").alias("__id"), F.col("__text_key").alias("__key"), "positions"
    )
    # as one value, the input's columns can't clash with those of the join
    whole = docs.select(F.struct("*").alias("__doc"))
    same = F.col("__doc.doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("__doc.text") == F.col("__key"))
    text, positions = F.col("__doc.text"), F.col("positions")
    lines = F.split(text, "\n")
    kept = let(
        lines,
        lambda found: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(found) - 1), positions), lambda i: F.get(found, i)),
            "\n",
        ),
    )
    counted = F.coalesce(F.size(F.filter(lines, lambda line: line.rlike(WORD))), F.lit(0))
    found = {
        "text": F.when(positions.isNull(), text).otherwise(kept),
        "n_lines": F.when(text.isNull(), 0).otherwise(counted),
        "n_removed": F.when(positions.isNull(), 0).otherwise(F.size(positions)),
    }
    columns = dict.fromkeys([*docs.columns, *found])
    return whole.join(marks, same, "left").select(*[found.get(c, F.col(f"__doc.`{c}`")).alias(c) for c in columns])
