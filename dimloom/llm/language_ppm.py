"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.common import stored

#: Bytes in the longest context. A gram is a context and the byte after it.
ORDER = 3


def grams(text: str) -> np.ndarray:
    """For each byte of ``text``, itself and the ``ORDER`` bytes before it as one number (zeros before the start)."""
    data = np.frombuffer(b"\0" * ORDER + text.encode(), np.uint8).astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:] if len(data) > ORDER else data[:0]


@dataclass
class ContextTrees:
    """Frozen counts of all languages: per order, sorted grams and a count column per language.

    ``seen[k]`` holds grams of ``k`` context bytes; ``total[k]`` and ``kinds[k]``
    give, per context, how often and by how many different bytes it was followed.
    """

    languages: list[str]
    seen: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    total: list[np.ndarray]
    kinds: list[np.ndarray]
    lengths: np.ndarray

    def code_lengths(self, wanted: np.ndarray) -> np.ndarray:
        """Bits that each language's tree spends on each gram, as a (gram, language) matrix.

        The longest context is asked first. If it has seen the byte after it, its
        share codes the byte; else an escape is coded and the next shorter
        context is asked, down to all 256 bytes alike. The escape probability is
        the number of different bytes seen over that plus the number of bytes.
        """
        bits = np.zeros((len(wanted), len(self.languages)), np.float64)
        open_ = np.ones_like(bits, bool)
        for k in range(ORDER, -1, -1):
            gram = wanted & np.uint32((1 << 8 * (k + 1)) - 1)
            n = _rows(self.seen[k], self.counts[k], gram)
            total = _rows(self.contexts[k], self.total[k], gram >> 8)
            kinds = _rows(self.contexts[k], self.kinds[k], gram >> 8)
            known, hit = total > 0, n > 0
            room = np.where(known, total + kinds, 1.0)
            bits += np.where(open_ & known, np.log2(room) - np.log2(np.where(hit, n, np.maximum(kinds, 1e-9))), 0)
            open_ &= ~hit
        return bits + 8.0 * open_

    def score(self, text: str) -> np.ndarray:
        """Bits per language for the whole text."""
        wanted = grams(text)
        at = np.minimum(np.searchsorted(self.seen[ORDER], wanted), len(self.seen[ORDER]) - 1)
        known = self.seen[ORDER][at] == wanted
        # how often each known gram occurs, times its prepared code lengths
        times = np.bincount(at[known], minlength=0)
        bits = times @ self.lengths[: len(times)]
        if not known.all():
            rare, n = np.unique(wanted[~known], return_counts=True)
            bits = bits + n @ self.code_lengths(rare)
        return bits


def _rows(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``values`` of the ``wanted`` keys, zeros where a key is missing."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], 0)


def learn_languages(docs: DataFrame, language: str = "lang", rarest: int = 1 << 20) -> ContextTrees | None:
    """Count grams over every text with a language and freeze them as context trees.

    All texts are read and counted on the executors. The model keeps the grams
    that make up at least one in ``rarest`` of their own language's, so at most
    that many per order and language; a pruned gram is coded through a shorter
    context. How much text other languages have doesn't matter, and no language
    is ever lost. None if no row has both a text and a language.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                found, n = np.unique(np.concatenate([grams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": name, "gram": found.astype(np.int64), "n": n})

    known = docs.select(F.col(language).alias("lang"), "text").where("lang is not null and length(text) > 0")
    found = known.mapInPandas(counted, "lang string, gram long, n long")
    longest = stored(found.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    sizes = longest.groupBy("lang").agg(F.sum("n").alias("size"))
    # a gram of a lower order is the end of longer ones, so its count is their sum
    orders = F.explode(
        F.array(*[F.struct(F.lit(k).alias("k"), F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram")) for k in range(ORDER + 1)])
    )
    rows = (
        longest.select("lang", "n", orders.alias("o"))
        .groupBy("lang", "o.k", "o.gram")
        .agg(F.sum("n").alias("n"))
        .join(sizes, "lang")
        .where(F.col("n") * rarest >= F.col("size"))
        .drop("size")
        .toArrow()
        .to_pandas()
    )
    return freeze(rows) if len(rows) else None


def freeze(rows: pd.DataFrame) -> ContextTrees:
    languages = sorted(rows["lang"].unique())
    column = rows["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    trees = ContextTrees(languages, [], [], [], [], [], np.empty(0))
    for k in range(ORDER + 1):
        of = (rows["k"] == k).to_numpy()
        keys, at = np.unique(rows["gram"].to_numpy()[of].astype(np.uint32), return_inverse=True)
        counts = np.zeros((len(keys), len(languages)))
        counts[at, column[of]] = rows["n"].to_numpy()[of]
        contexts, at = np.unique(keys >> 8, return_inverse=True)
        total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(total, at, counts)
        np.add.at(kinds, at, counts > 0)
        for values, value in zip(
            (trees.seen, trees.counts, trees.contexts, trees.total, trees.kinds), (keys, counts, contexts, total, kinds)
        ):
            values.append(value if len(value) else np.zeros((1, len(languages))) if value.ndim == 2 else np.zeros(1, np.uint32))
    trees.lengths = trees.code_lengths(trees.seen[ORDER])
    return trees


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each document, from its whole text.

    The prediction is the language whose tree gives the shortest code; ``score``
    is its share of probability among all languages, for equal priors. Texts
    that are NULL or hold no letter get ``und`` and 0, as do all texts if there
    is no model. Keeps all rows and columns, replacing input columns of those
    names.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def predicted(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            if model.value is None or not text or not any(map(str.isalpha, text)):
                found.append(("und", 0.0))
                continue
            bits = model.value.score(text)
            best = int(bits.argmin())
            found.append((model.value.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    udf = F.pandas_udf(predicted, "lang_pred string, score double")
    return docs.withColumn("__p", udf("text")).withColumns({c: F.col(f"__p.{c}") for c in ("lang_pred", "score")}).drop("__p")
