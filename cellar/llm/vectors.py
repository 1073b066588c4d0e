"""Helpers for exact searches among vectors: whole-number components, blocks of bounded size and the first results of many groups."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LONG = np.iinfo(np.int64)


def whole_vectors(vectors: DataFrame, scale: float, *keep: str) -> DataFrame:
    """(row, vec_id, ``*keep``, v) of the rows of ``vectors`` (vec_id, embedding) that can be scored.

    ``v`` holds floor(``scale`` * x) of each component x, as doubles.  Left out are rows without a vec_id and vectors that are NULL
    or empty or hold NULL or a non-finite number.  ``row`` tells repeated rows apart.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
            .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), *keep, whole.alias("v")))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = column.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of at most ``rows`` rows, each with vectors ``v`` of one length."""

    def one_length(waiting: list[pa.RecordBatch]) -> Iterator[pa.Table]:
        table = pa.Table.from_batches(waiting)
        sizes = np.concatenate([np.diff(chunk.offsets.to_numpy()) for chunk in table["v"].chunks])
        for size in np.unique(sizes).tolist():
            yield table.take(np.flatnonzero(sizes == size))

    waiting, n = [], 0
    for batch in batches:
        while len(batch):
            part = batch.slice(0, rows - n)
            batch = batch.slice(len(part))
            waiting.append(part)
            n += len(part)
            if n == rows:
                yield from one_length(waiting)
                waiting, n = [], 0
    if n:
        yield from one_length(waiting)


def in_turns(queries: DataFrame, most: int) -> Iterator[pa.Table]:
    """The rows of ``queries`` in tables of about ``most`` rows, each small enough for every task to hold."""
    turns = math.ceil(queries.count() / most)
    for turn in range(turns):
        yield queries.where(F.pmod(F.xxhash64("row"), F.lit(turns)) == turn).toArrow()


def as_long(scores: np.ndarray) -> np.ndarray:
    """Scores as 64-bit integers; those beyond that range become its ends."""
    inside = (scores > _LONG.min) & (scores < _LONG.max)
    return np.where(inside, np.where(inside, scores, 0).astype(np.int64), np.where(scores > 0, _LONG.max, _LONG.min))


class Firsts:
    """The highest scores offered to each of many groups, ties by the smaller id.

    ``least`` is what a score has to reach to count in its group: the bound given at first, then the last score of a full group.
    """

    def __init__(self, least: np.ndarray, most: int):
        self.least, self.most = least.astype(np.float64), most
        self.group, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def offer(self, group: np.ndarray, score: np.ndarray, ident: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ident = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, ident)))
        order = np.lexsort((ident, -score, group))
        group = group[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = place < self.most
        self.group, self.score, self.id = group[kept], score[order[kept]], ident[order[kept]]
        last = place[kept] == self.most - 1
        full = self.group[last]
        self.least[full] = np.maximum(self.least[full], self.score[last])
