"""Exact search for the highest inner products, with KD-trees.

The vectors are searched in shards of bounded size.  A shard is split at medians until its leaves are small, and each leaf keeps the
tight box around its vectors.  No vector in a box can score more with a query than the box's best corner, so a query visits leaves in
the order of these bounds and stops at the first one below its last result so far.  That score goes with the query from shard to
shard; a sample of all vectors gives the first one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.common import stored
from cellar.llm.vectors import Firsts, as_long, blocks, in_turns, matrix, whole_vectors

#: Queries that every task holds at once, vectors of a shard and of a leaf, and vectors of the sample that gives the first bounds.
QUERIES, SHARD, LEAF, SAMPLE = 16_384, 16_384, 256, 8_192


def leaves(points: np.ndarray, most: int = LEAF) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The rows of each leaf of a KD-tree over ``points``, and the lowest and highest corner of its box."""
    found, low, high = [], [], []
    waiting = [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        own = points[rows]
        least, greatest = own.min(0), own.max(0)
        if len(rows) <= most:
            found.append(rows)
            low.append(least)
            high.append(greatest)
            continue
        half = len(rows) // 2
        order = np.argpartition(own[:, np.argmax(greatest - least)], half)
        waiting += [rows[order[half:]], rows[order[:half]]]
    return found, np.stack(low), np.stack(high)


def visit(points: np.ndarray, row: np.ndarray, ident: np.ndarray, queries: np.ndarray, own: np.ndarray, best: Firsts) -> None:
    """Offer to ``best`` what the vectors of one shard score with each query; ``own`` is the query's own row, which doesn't count."""
    parts, low, high = leaves(points)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    # An inner box encloses its leaves, so visiting boxes best first comes down to the leaves in the order of their own bounds.
    order = np.argsort(-bounds, axis=1, kind="stable")
    going = np.arange(len(queries))
    for step in range(len(parts)):
        leaf = order[going, step]
        worth = bounds[going, leaf] >= best.least[going]
        going, leaf = going[worth], leaf[worth]
        if not len(going):
            return
        by_leaf = np.argsort(leaf, kind="stable")
        cuts = np.flatnonzero(np.diff(leaf[by_leaf])) + 1
        offers = []
        for asking in np.split(going[by_leaf], cuts):
            here = parts[order[asking[0], step]]
            scores = queries[asking] @ points[here].T
            i, j = np.nonzero(scores >= best.least[asking, None])
            other = row[here[j]] != own[asking[i]]
            i, j = i[other], j[other]
            offers.append((asking[i], scores[i, j], ident[here[j]]))
        best.offer(*(np.concatenate(x) for x in zip(*offers)))


def _search(points: DataFrame, queries: pa.Table, least: np.ndarray, k: int) -> DataFrame:
    """(query, score, vec_id): for each of ``queries`` the best ``k`` of every task's vectors that score ``least`` or more."""
    shared = points.sparkSession.sparkContext.broadcast((queries["row"].to_numpy(), queries["v"].combine_chunks(), least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, vectors, first = shared.value
        sizes = np.diff(vectors.offsets.to_numpy())
        of_size = {size: np.flatnonzero(sizes == size) for size in np.unique(sizes).tolist()}
        held = {size: matrix(pa.chunked_array([vectors.take(pa.array(q))])) for size, q in of_size.items()}
        best = {size: Firsts(first[q], k) for size, q in of_size.items()}
        for shard in blocks(batches, SHARD):
            points_here = matrix(shard["v"])
            size = points_here.shape[1]
            if size in held:
                visit(points_here, shard["row"].to_numpy(), shard["vec_id"].to_numpy(), held[size], asked[of_size[size]], best[size])
        for size, found in best.items():
            yield pa.record_batch([asked[of_size[size]][found.group], as_long(found.score), found.id], ["query", "score", "vec_id"])

    return points.select("row", "vec_id", "v").mapInArrow(run, "query long, score long, vec_id long")


def highest_scores(vectors: DataFrame, asked: F.Column, k: int = 20, scale: float = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id, embedding) where ``asked`` holds, the ``k`` others with
    the highest score, ties by the smaller vec_id; all others if there are fewer.

    The score of two vectors is the inner product of floor(``scale`` * x) over their components x, exact up to 2^53.  Rows without a
    vec_id and vectors that are NULL, empty or hold NULL or non-finite numbers take no part, and vectors of different lengths have no
    score.  Repeated rows are rows of their own.  No rows give no result.
    """
    points = stored(whole_vectors(vectors.withColumn("asked", asked), scale, "asked"), "whole-vectors")
    queries = points.where("asked").select("row", "vec_id", "v")
    sample = stored(points.orderBy(F.xxhash64("row")).limit(SAMPLE), "vector-sample")
    found = None
    for turn in in_turns(queries, QUERIES):
        least = np.full(len(turn), -np.inf)
        near = _search(sample, turn, least, k).groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least"))
        known = near.where(F.col("n") == k).toPandas()
        order = np.argsort(turn["row"].to_numpy())
        least[order[np.searchsorted(turn["row"].to_numpy(), known["query"], sorter=order)]] = known["least"]
        here = stored(_search(points, turn, least, k), "highest-scores")
        found = here if found is None else found.unionAll(here)
    if found is None:
        return points.limit(0).selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0L AS score")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    names = queries.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).join(names, "query").select("query_id", "rank", "vec_id", "score")
