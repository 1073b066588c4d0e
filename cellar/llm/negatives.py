"""Hard negatives: vectors that score high with an anchor though they are labelled otherwise.

Both an anchor's positives and its negatives are windows: the first few vectors, by falling score, within a range of scores.  A window
is filled by threshold joins.  The join looks for scores near the top of the window first; the windows that stay open are joined again
with a lower threshold, below what was searched before, until they are full or their range ends.

A threshold join reads an inverted index of a block of vectors: strips of dimensions, those with most weight first, each with the
vectors listed in it.  A vector is not listed once the norm of what follows can't reach the lowest threshold by itself.  Scores add up
strip by strip, and a vector leaves when its partial scores and the norms that remain rule out every anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.common import stored
from cellar.llm.vectors import Firsts, as_long, blocks, in_turns, matrix, whole_vectors

#: Anchors that every task holds at once, vectors of a block, and dimensions of a strip.
ANCHORS, BLOCK, STRIP = 4_096, 1_024, 16
#: Thresholds of the joins, as parts of the highest score that a window can hold; the last join has the window's own lower end.
FALLING = (0.75, 0.5, 0.25, 0.0)
#: Norms are rounded, while whole scores are exact up to 2^53.
ROUNDING = 0.5


def pairs_above(anchors: np.ndarray, points: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(point, anchor, score) of every pair that scores ``least`` of the anchor or more."""
    weight = np.argsort(-np.einsum("ij,ij->j", points, points))
    anchors, points = anchors[:, weight], points[:, weight]
    cuts = [*range(0, points.shape[1], STRIP), points.shape[1]]
    after = [np.sqrt(np.stack([np.einsum("ij,ij->i", v[:, c:], v[:, c:]) for c in cuts])) for v in (anchors, points)]
    partial = np.zeros((len(points), len(anchors)))
    listed, strips = np.arange(len(points)), np.zeros(len(points), np.int64)
    lowest = least.min() - ROUNDING
    for s, (start, end) in enumerate(zip(cuts, cuts[1:])):
        listed = listed[after[1][s, listed] * after[0][s].max() >= lowest]
        if not len(listed):
            break
        partial[listed] += points[listed, start:end] @ anchors[:, start:end].T
        strips[listed] = s + 1
        possible = partial[listed] + after[1][s + 1, listed, None] * after[0][s + 1] >= least - ROUNDING
        listed = listed[possible.any(1)]
    point, anchor = np.nonzero(partial + after[1][strips, np.arange(len(points)), None] * after[0][strips] >= least - ROUNDING)
    score = partial[point, anchor]
    unlisted = strips[point] < len(cuts) - 1
    score[unlisted] = np.einsum("ij,ij->i", points[point[unlisted]], anchors[anchor[unlisted]])
    above = score >= least[anchor]
    return point[above], anchor[above], score[above]


def _joined(points: DataFrame, anchors: pa.Table, windows: pd.DataFrame, same: bool, k: int) -> DataFrame:
    """(window, score, vec_id): what every task's vectors give to ``windows`` (window, anchor, low, high), ``k`` each at most.

    ``same`` says whether a vector's label has to be its anchor's, or must not be.
    """
    windows = windows.sort_values("anchor")
    shared = points.sparkSession.sparkContext.broadcast((anchors, windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = shared.value
        own_row, own_label = anchors["row"].to_numpy(), anchors["label"].to_numpy()
        window, of, low, high = (windows[c].to_numpy() for c in ("window", "anchor", "low", "high"))
        sizes = np.concatenate([np.diff(chunk.offsets.to_numpy()) for chunk in anchors["v"].chunks])
        held: dict[int, tuple] = {}
        best = Firsts(low, k)
        for block in blocks(batches, BLOCK):
            here = matrix(block["v"])
            size = here.shape[1]
            if size not in held:
                asking = np.intersect1d(of, np.flatnonzero(sizes == size))
                held[size] = asking, matrix(anchors["v"].take(pa.array(asking))) if len(asking) else None
            asking, vectors = held[size]
            if not len(asking):
                continue
            first, last = np.searchsorted(of, asking), np.searchsorted(of, asking, side="right")
            point, anchor, score = pairs_above(vectors, here, np.minimum.reduceat(best.least, first))
            row, label = block["row"].to_numpy()[point], block["label"].to_numpy()[point]
            fits = ((label == own_label[asking[anchor]]) == same) & (row != own_row[asking[anchor]])
            point, anchor, score = point[fits], anchor[fits], score[fits]
            # An anchor's windows follow each other.
            n = (last - first)[anchor]
            w = np.repeat(first[anchor] - np.cumsum(n) + n, n) + np.arange(n.sum())
            point, score = np.repeat(point, n), np.repeat(score, n)
            inside = (score >= best.least[w]) & (score <= high[w])
            best.offer(w[inside], score[inside], block["vec_id"].to_numpy()[point[inside]])
        yield pa.record_batch([window[best.group], as_long(best.score), best.id], ["window", "score", "vec_id"])

    return points.select("row", "vec_id", "label", "v").mapInArrow(run, "window long, score long, vec_id long")


def filled(points: DataFrame, anchors: pa.Table, windows: pd.DataFrame, same: bool, k: int, label: str) -> DataFrame:
    """(window, rank, vec_id, score): the first ``k`` vectors, by falling score, of each of ``windows`` (window, anchor, low, high, top).

    ``top`` is the highest score that the window can hold, where the search begins.
    """
    first = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))
    parts, missing = [], np.full(len(windows), k)
    for part in (*FALLING, None):
        low = windows["low"].to_numpy() if part is None else np.maximum(windows["low"], np.floor(part * windows["top"])).to_numpy()
        searched = (missing > 0) & (low <= windows["high"].to_numpy())
        if searched.any():
            found = _joined(points, anchors, windows.assign(low=low)[searched], same, k)
            found = stored(found.withColumn("place", first).where(F.col("place") <= k).drop("place"), label)
            parts.append(found)
            counted = found.groupBy("window").count().toPandas()
            missing = missing - windows["window"].map(counted.set_index("window")["count"]).fillna(0).to_numpy()
        # The next join goes on below this one.
        windows = windows.assign(high=np.minimum(windows["high"], low - 1))
    if not parts:
        return points.limit(0).selectExpr("row AS window", "1 AS rank", "vec_id", "0L AS score")
    every = parts[0]
    for more in parts[1:]:
        every = every.unionAll(more)
    return every.withColumn("rank", first).where(F.col("rank") <= k).select("window", "rank", "vec_id", "score")


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, k: int = 10, least: int = 30, most: int = 90,
                   scale: float = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``vectors`` (vec_id, embedding, label).

    Anchors are the rows where ``anchor`` holds.  Their positives are the first ``positives`` other rows of the same label.  For each of
    these, the negatives are the first ``k`` rows of another label whose score is ``least`` to ``most`` percent of the positive's.
    Higher scores come first, ties by the smaller vec_id; where there are fewer rows, all are returned.

    The score of two vectors is the inner product of floor(``scale`` * x) over their components x, exact up to 2^53.  Rows without a
    vec_id or label and vectors that are NULL, empty or hold NULL or non-finite numbers take no part, and vectors of different lengths
    have no score.  Repeated rows are rows of their own.  No rows give no result.
    """
    labelled = vectors.where("label IS NOT NULL").select("vec_id", "embedding", F.xxhash64("label").alias("label"), anchor.alias("anchor"))
    points = stored(whole_vectors(labelled, scale, "label", "anchor"), "labelled-vectors")
    longest = F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))
    longest = points.agg(longest).first()[0]
    mined = None
    for turn in in_turns(points.where("anchor").select("row", "vec_id", "label", "v"), ANCHORS):
        norms = np.array([np.linalg.norm(v) for v in turn["v"].to_pylist()])
        own = pd.DataFrame({"window": np.arange(len(turn)), "anchor": np.arange(len(turn)), "low": -np.inf, "high": np.inf,
                            "top": norms * longest})
        near = filled(points, turn, own, True, positives, "positives").toPandas().sort_values(["window", "rank"], ignore_index=True)
        score = near["score"].to_numpy()
        # Whole numbers, so that rounding never moves a score over the ends of its window.
        high = np.array([most * s // 100 for s in score.tolist()], dtype=np.float64)
        windows = pd.DataFrame({"window": np.arange(len(near)), "anchor": near["window"], "high": high, "top": high,
                                "low": np.array([-(-least * s // 100) for s in score.tolist()], dtype=np.float64)})
        names = pd.DataFrame({"window": np.arange(len(near)), "anchor_id": turn["vec_id"].to_numpy()[near["window"]],
                              "positive_id": near["vec_id"], "positive_score": score})
        names = points.sparkSession.createDataFrame(names, "window long, anchor_id long, positive_id long, positive_score long")
        here = filled(points, turn, windows, False, k, "negatives").join(names, "window")
        here = stored(here.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                                  F.col("score").alias("negative_score")), "hard-negatives")
        mined = here if mined is None else mined.unionAll(here)
    if mined is None:
        return points.limit(0).selectExpr("vec_id AS anchor_id", "vec_id AS positive_id", "1 AS rank", "vec_id AS negative_id",
                                          "0L AS positive_score", "0L AS negative_score")
    return mined
