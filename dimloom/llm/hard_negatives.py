"""Hard negatives: for an anchor and one of its positives, the other-label vectors that score nearly as high.

Components are integers. Several candidates are packed into one wide number,
each in a field of its own, with a bias that keeps all fields from going below
zero. One product per anchor component then adds to the scores of all of them,
and cutting the fields apart again gives every score exactly. The wide numbers
are doubles, whose 53 bits hold whole numbers exactly, so the products are one
matrix multiplication; numbers that don't fit become Python integers.

Anchors and candidates are cut into tiles, and each pair of tiles is one task's
bounded work. No task sees a whole label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.common import stored

_ANCHORS, _CANDIDATES, _STRIPE = 16_384, 8_192, 256


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products of two matrices of whole numbers, exactly, several candidates to a multiplication."""
    depth = anchors.shape[1]
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    most = max(depth, 1) * (int(anchors.max(initial=0)) - low_a) * (int(candidates.max(initial=0)) - low_c)
    width = most.bit_length() + 1
    fields, kind = (53 // width, np.float64) if width <= 53 else (1, object)
    a, c = (anchors.astype(kind) - low_a), (candidates.astype(kind) - low_c)
    wide = np.zeros((-(-len(c) // fields), depth), kind)
    for i in range(fields):
        part = c[i::fields]
        wide[: len(part)] += part * 2 ** (width * i)
    products = (a @ wide.T).astype(np.int64 if kind is np.float64 else object)
    scores = np.empty((len(a), len(c)), products.dtype)
    for i in range(fields):
        part = scores[:, i::fields]
        part[:] = products[:, : part.shape[1]] >> (width * i) & ((1 << width) - 1)
    # take the biases out again: (a - low_a)(c - low_c) = ac - low_c a - low_a c + low_a low_c
    scores += low_c * anchors.astype(scores.dtype).sum(1)[:, None] + low_a * candidates.astype(scores.dtype).sum(1)
    scores -= depth * low_a * low_c
    return scores.astype(np.int64)


def _matrix(vectors: pd.Series, depth: int) -> np.ndarray:
    """One row per vector; what a shorter vector lacks counts as 0."""
    out = np.zeros((len(vectors), depth), np.int64)
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def _first_of_each(row: np.ndarray, score: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Which places hold one of the ``top`` best of their row: higher scores first, ties by smaller id."""
    order = np.lexsort((ids, -score, row))
    begins = np.r_[True, row[order][1:] != row[order][:-1]]
    rank = np.arange(len(order)) - np.flatnonzero(begins)[np.cumsum(begins) - 1] if len(order) else order
    return order[rank < top]


def _tiles(anchors: DataFrame, candidates: DataFrame):
    """Both sides dealt into pairs of tiles, for :meth:`cogroup`; each side is copied once per tile of the other."""
    down, across = anchors.count() // _ANCHORS + 1, candidates.count() // _CANDIDATES + 1

    def dealt(rows: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        own_tile = F.pmod(F.monotonically_increasing_id(), F.lit(own_tiles)).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.lit(other_tiles - 1)))
        return rows.withColumn(own, own_tile).withColumn(other, copies)

    left = dealt(anchors, "down", down, "across", across).groupBy("down", "across")
    return left.cogroup(dealt(candidates, "across", across, "down", down).groupBy("down", "across"))


def _striped(anchors: pd.DataFrame, candidates: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Scores of a pair of tiles, some anchors at a time."""
    depth = max((len(v) for side in (anchors, candidates) for v in side["vector"]), default=0)
    matrix = _matrix(candidates["vector"], depth)
    for begin in range(0, len(anchors), _STRIPE):
        stripe = anchors.iloc[begin : begin + _STRIPE]
        yield stripe, packed_scores(_matrix(stripe["vector"], depth), matrix)


def _together(frames: list[pd.DataFrame], columns: list[str]) -> pd.DataFrame:
    return pd.concat([pd.DataFrame(columns=columns, dtype=np.int64), *frames])


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """The hardest negatives for each anchor and positive among all of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` says
    which rows are anchors. Each component is multiplied by ``scale`` and rounded
    down; scores are inner products of those. Higher scores come first, ties by
    smaller id. An anchor's positives are its first ``positives`` other rows of
    its label. Negatives have another label and score from ``percent``
    hundredths of the positive's score up to that score; the first ``negatives``
    of them are returned, all if there are fewer.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows take no part if their id,
    label or vector is NULL or a component is NULL or not finite. What a shorter
    vector lacks counts as 0. Of rows that share an id, the one with the greatest
    label and vector counts. An empty table gives an empty result; other columns
    are not read. Scores must fit in 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    # stored, so that a row keeps its tile whichever executor reads it
    rows = stored(
        known.select("vec_id", F.struct("label", whole.alias("vector"), is_anchor.alias("anchor")).alias("row"))
        .groupBy("vec_id")
        .agg(F.max("row").alias("row"))
        .select("vec_id", "row.*"),
        "whole-vectors",
    )
    candidates, anchors = rows.drop("anchor"), rows.where("anchor").drop("anchor")

    def close(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found, ids, labels = [], candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        for stripe, scores in _striped(anchors, candidates):
            alike = stripe["label"].to_numpy()[:, None] == labels
            row, at = np.nonzero(alike & (stripe["vec_id"].to_numpy()[:, None] != ids))
            best = _first_of_each(row, scores[row, at], ids[at], positives)
            row, at = row[best], at[best]
            anchor = stripe["vec_id"].to_numpy()[row]
            found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": ids[at], "positive_score": scores[row, at]}))
        return _together(found, ["anchor_id", "positive_id", "positive_score"])

    def ranked(rows: DataFrame, keys: list[str], score: str, other: str, top: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    near = _tiles(anchors, candidates).applyInPandas(close, "anchor_id long, positive_id long, positive_score long")
    chosen = stored(ranked(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    wanted = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("ids"), F.collect_list("positive_score").alias("scores")
    )
    pairs = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def hard(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found, ids, labels = [], candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        for stripe, scores in _striped(anchors, candidates):
            differs = stripe["label"].to_numpy()[:, None] != labels
            for i in range(positives):
                has = stripe["ids"].map(len).to_numpy() > i
                goal = np.array([s[i] if i < len(s) else 0 for s in stripe["scores"]], np.int64)[:, None]
                lowest = -(-percent * goal // 100)
                row, at = np.nonzero(differs & has[:, None] & (scores >= lowest) & (scores <= goal))
                best = _first_of_each(row, scores[row, at], ids[at], negatives)
                row, at = row[best], at[best]
                anchor, positive = stripe["vec_id"].to_numpy()[row], np.array([s[i] for s in stripe["ids"].iloc[row]], np.int64)
                columns = (anchor, positive, goal[row, 0], ids[at], scores[row, at])
                found.append(pd.DataFrame(dict(zip(pairs, columns))))
        return _together(found, pairs)

    found = _tiles(stored(anchors.join(wanted, "vec_id"), "anchors"), candidates).applyInPandas(
        hard, ", ".join(f"{c} long" for c in pairs)
    )
    best = ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
