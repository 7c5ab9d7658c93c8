"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature is cut into bins. Boosting visits the features in a cycle and fits
a shallow tree on one feature at a time, adding its leaves to that feature's
lookup table; afterwards the same is done for the feature pairs that still
explain most. A score is then a sum of table entries, which is easy to inspect
and cheap to compute for whole batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "distinct_windows",
    "top_word",
    "repeats_previous",
    "repeated_lines",
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "punctuation",
    "log_line_words",
)
_CAPITALS, _DIGITS, _SYMBOLS = (bytes(range(65, 91)), b"0123456789", b"#*$%&|<>@^~_=+{}[]\\/")
_PUNCTUATION = b".,;:?!()'\"-"


def features(text: str | None) -> tuple[float, ...]:
    """The values of :data:`FEATURES` for a whole text; all 0 for NULL and blank texts."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    counts = Counter(words)
    windows = max(1, n - 2)

    def share(chars: bytes) -> float:
        return (size - len(raw.translate(None, chars))) / size

    return (
        float(np.log1p(n)),
        sum(map(len, words)) / n,
        len(counts) / n,
        len(set(zip(words, words[1:], words[2:]))) / windows if n > 2 else 1.0,
        max(counts.values()) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        share(_CAPITALS),
        share(_DIGITS),
        share(_SYMBOLS),
        raw.count(b"!") / n,
        share(_PUNCTUATION),
        float(np.log1p(n / len(lines))),
    )


@dataclass
class AdditiveModel:
    """``cuts[f]`` are the bin edges of feature ``f``; ``tables[f]`` its log-odds by bin.

    ``pairs`` maps two features to a table by the bins of both, on coarser cuts.
    """

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of feature values."""
        total = np.full(len(values), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[f], values[:, f], side="right")]
        bins = [np.searchsorted(cuts, values[:, f], side="right") for f, cuts in enumerate(self.coarse)]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf values by bin of the tree that best splits the bins, one greedy split after another."""

    def gain(low: int, high: int) -> tuple[float, int]:
        left_g, left_w = np.cumsum(gradient[low:high])[:-1], np.cumsum(weight[low:high])[:-1]
        all_g, all_w = gradient[low:high].sum(), weight[low:high].sum()
        if high - low < 2:
            return 0.0, low
        gains = left_g**2 / (left_w + 1) + (all_g - left_g) ** 2 / (all_w - left_w + 1) - all_g**2 / (all_w + 1)
        return float(gains.max()), low + 1 + int(gains.argmax())

    parts = [(0, len(gradient))]
    for _ in range(leaves - 1):
        found = [(*gain(*part), part) for part in parts]
        best, at, (low, high) = max(found)
        if best <= 1e-9:
            break
        parts.remove((low, high))
        parts += [(low, at), (at, high)]
    values = np.zeros(len(gradient))
    for low, high in parts:
        values[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + 1)
    return values


def _table(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """As :func:`_tree` for two features: one cut on either axis, so up to four leaves."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    rows, columns = gradient.shape
    best, chosen = -1.0, None
    for i in range(1, rows):
        for j in range(1, columns):
            blocks = [((0, i), (0, j)), ((0, i), (j, columns)), ((i, rows), (0, j)), ((i, rows), (j, columns))]
            sums = [
                (s[r1, c1] - s[r0, c1] - s[r1, c0] + s[r0, c0] for s in (g, w)) for (r0, r1), (c0, c1) in blocks
            ]
            leaves = [(a, b) for a, b in map(tuple, sums)]
            gain = sum(a * a / (b + 1) for a, b in leaves)
            if gain > best:
                best, chosen = gain, (blocks, leaves)
    values = np.zeros_like(gradient)
    for ((r0, r1), (c0, c1)), (a, b) in zip(*chosen):
        values[r0:r1, c0:c1] = a / (b + 1)
    return values


def fit(
    values: np.ndarray,
    labels: np.ndarray,
    rounds: int = 150,
    pair_rounds: int = 30,
    pairs: int = 5,
    bins: int = 64,
    rate: float = 0.15,
) -> AdditiveModel:
    """Boost the tables on logistic loss. With no rows or one class, every score is the smoothed base rate."""
    count = values.shape[1]

    def edges(f: int, n: int) -> np.ndarray:
        return np.unique(np.quantile(values[:, f], np.linspace(0, 1, n + 1)[1:-1])) if len(values) else np.empty(0)

    cuts, coarse = [edges(f, bins) for f in range(count)], [edges(f, 8) for f in range(count)]
    base = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(base / (1 - base))), cuts, [np.zeros(len(c) + 1) for c in cuts], coarse, {})
    if len(np.unique(labels)) < 2:
        return model
    total = np.full(len(labels), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    binned = [np.searchsorted(c, values[:, f], side="right") for f, c in enumerate(cuts)]
    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            gradient, weight = slopes()
            step = rate * _tree(*(np.bincount(binned[f], x, len(table)) for x in (gradient, weight)), leaves=3)
            table += step
            total += step[binned[f]]
    grid = [np.searchsorted(c, values[:, f], side="right") for f, c in enumerate(coarse)]

    def joint(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        at = grid[a] * shape[1] + grid[b]
        return tuple(np.bincount(at, x, shape[0] * shape[1]).reshape(shape) for x in slopes())

    splittable = [f for f in range(count) if len(coarse[f])]
    strength = {}
    for a, b in combinations(splittable, 2):
        gradient, weight = joint(a, b)
        strength[a, b] = float((gradient**2 / (weight + 1)).sum())
    for a, b in sorted(strength, key=strength.get, reverse=True)[:pairs]:
        model.pairs[a, b] = np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1))
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * _table(*joint(a, b))
            table += step
            total += step[grid[a], grid[b]]
    return model


def learn(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a NULL in either
    are ignored, and a document labelled twice counts once, as its lower label.
    The texts of all documents may be labelled: only the chosen rows' features
    reach the driver.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("__id"))
        .agg(F.min(label).cast("double").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(max_rows)
    )

    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    measured = F.pandas_udf(measure, "array<double>")
    # at most max_rows ids, so they always fit every executor
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))
    rows = (
        labelled.select("doc_id", "__label", measured("text").alias("__values"))
        .groupBy("doc_id")
        .agg(F.min(F.struct("__values", "__label")).alias("row"))
        .select("doc_id", "row.*")
        .toPandas()
        .sort_values("doc_id")
    )
    values = np.array(rows["__values"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(values, rows["__label"].to_numpy(dtype=float))


def score_texts(docs: DataFrame, model: AdditiveModel, name: str = "score") -> DataFrame:
    """Add the model's probability of label 1 for each whole text, NULL and empty texts included.

    Keeps all rows and columns; an input column called ``name`` is replaced.
    """

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([features(t) for t in texts]).reshape(-1, len(FEATURES))))

    return docs.withColumn(name, F.pandas_udf(scored, "double")("text"))

