"""Near-duplicate vectors by refining a graph of nearest neighbours.

Every vector keeps the few nearest others that are known, however far they are.  Trees of random splits give the first ones: the
vectors are sorted by the leaves they fall into, and runs of them are compared.  Then neighbours of one vector are compared with
each other, and the nearer ones replace others, until hardly any list changes.  Only then does the threshold decide what links.
Where many vectors are all close, lists of a fixed length fill up; there the lists grow to the whole connected group, which is
compared block by block.  Some vectors are then compared with all others.  More trees are grown until nearly all of their links
are found, of those with few links as of those with many.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.common import connected_components, stored

THRESHOLD = 0.98
#: Trees a round, splits of each, vectors compared at once along it, and those that two such runs share.
TREES, SPLITS, RUN, SHARED = 4, 24, 512, 64
#: Neighbours that a list holds, vectors around one that are compared with each other, and part of the lists that may still change.
NEIGHBOURS, AROUND, CHANGING = 8, 12, 0.001
#: Cosines of vectors in half precision are off by less than this.
ROUNDING = 0.002
BLOCK = 512
#: Vectors that are audited at first and at most, and how many of them should have a few links.
AUDITED, MOST, ENOUGH = 1000, 16_000, 200
#: Part of the audited links that has to be found, and rounds after which the search has failed.
RECALL, ROUNDS = 0.99, 30


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _units(vectors: DataFrame) -> DataFrame:
    """(row, space, unit): vectors of length one, of those that can link; only vectors of one space are compared."""
    usable = vectors.where("label IS NOT NULL").select(
        "row", F.concat_ws(":", "label", F.size("embedding")).alias("space"), F.col("embedding").cast("array<double>").alias("v"))
    usable = usable.where(F.forall("v", lambda x: F.coalesce((x == x) & (F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))))
    largest = F.array_max(F.transform("v", F.abs))
    scaled = usable.where(largest > 0).withColumn("v", F.transform("v", lambda x: x / largest))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return scaled.select("row", "space", norm.alias("norm"), "v").select(
        "row", "space", F.transform("v", lambda x: x / F.col("norm")).alias("unit"))


def _axes(units: DataFrame, seed: int) -> dict[int, np.ndarray]:
    """Normals of each tree's splits by vector length: differences of two vectors, so that splits fall where the vectors are."""
    some = units.orderBy(F.xxhash64("row", F.lit(seed))).limit(2 * TREES * SPLITS).select("unit").toPandas()["unit"]
    axes = {}
    for size in sorted({len(v) for v in some}):
        own = np.stack([v for v in some if len(v) == size])
        rng = np.random.Generator(np.random.PCG64([seed, size]))
        a, b = rng.integers(0, len(own), (2, TREES * SPLITS))
        axes[size] = (own[a] - own[b] + rng.normal(size=(TREES * SPLITS, size)) * 1e-3).T
    return axes


def _joined(near: np.ndarray) -> np.ndarray:
    """The first row that links reach from each row."""
    label = np.arange(len(near))
    while True:
        least = np.minimum(label, np.where(near, label, len(near)).min(1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _along_trees(units: DataFrame, seed: int, threshold: float) -> DataFrame:
    """(a, b, cosine): the nearest of the vectors in each one's leaves; without a cosine, a and b are connected by links."""
    axes = units.sparkSession.sparkContext.broadcast(_axes(units, seed))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                normals = axes.value.get(size, np.ones((size, TREES * SPLITS)))
                sides = (_matrix(part.column(2)) @ normals > 0).reshape(len(part), TREES, SPLITS)
                leaves = sides @ (1 << np.arange(SPLITS)[::-1])
                for k in range(TREES):
                    yield pa.record_batch([part.column(0), part.column(1), pa.array(np.full(len(part), k)), pa.array(leaves[:, k]),
                                           part.column(2)], ["row", "space", "tree", "leaf", "unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if last is None else [*last.to_batches(), batch]).combine_chunks()
            last = table.slice(max(0, len(table) - SHARED))
            rows = table["row"].to_numpy()
            lists = table["unit"].combine_chunks()
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            values = lists.flatten().to_numpy(zero_copy_only=False)
            space = table["space"].combine_chunks().dictionary_encode().indices.to_numpy() * TREES + table["tree"].to_numpy()
            for s in np.unique(space).tolist():
                own = np.flatnonzero(space == s)
                unit = values[ends[own[0]]:ends[own[-1] + 1]].reshape(len(own), -1)
                for start in range(0, max(1, len(own) - SHARED), RUN - SHARED):
                    start = max(0, min(start, len(own) - RUN))
                    here, run = rows[own[start:start + RUN]], unit[start:start + RUN]
                    if len(here) < 2:
                        continue
                    cosine = run @ run.T
                    np.fill_diagonal(cosine, -2)
                    k = min(NEIGHBOURS, len(here) - 1)
                    best = np.argpartition(cosine, -k, axis=1)[:, -k:]
                    yield pa.record_batch([np.repeat(here, k), here[best].ravel(), np.take_along_axis(cosine, best, 1).ravel()],
                                          ["a", "b", "cosine"])
                    linked = np.flatnonzero(cosine.max(1) >= threshold)
                    if len(linked):
                        first = linked[_joined(cosine[np.ix_(linked, linked)] >= threshold)]
                        yield pa.record_batch([pa.array(here[linked]), pa.array(here[first]), pa.nulls(len(linked), pa.float64())],
                                              ["a", "b", "cosine"])

    order = ["space", "tree", "leaf", "shuffled", "row"]
    return (units.mapInArrow(place, "row long, space string, tree long, leaf long, unit array<double>")
            .withColumn("shuffled", F.xxhash64("row", "tree", F.lit(seed))).repartitionByRange(*order).sortWithinPartitions(*order)
            .select("row", "space", "tree", "unit").mapInArrow(compare, "a long, b long, cosine double").where("a != b"))


def _nearest(pairs: DataFrame) -> DataFrame:
    """The lists (a, b, cosine, fresh) that hold the nearest of ``pairs``; equally near ones are spread over the lists."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), F.xxhash64("a", "b"))
    return (pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEIGHBOURS).drop("place"))


def _halves(units: DataFrame) -> DataFrame:
    """(row, half): the vectors in half precision, to rank neighbours by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                data = pa.py_buffer(_matrix(part.column(1)).astype(np.float16).tobytes())
                half = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * size), len(part), [None, data])
                yield pa.record_batch([part.column(0), half.cast(pa.binary())], ["row", "half"])

    return units.select("row", "unit").mapInArrow(run, "row long, half binary")


def _offers(lists: DataFrame, halves: DataFrame) -> DataFrame:
    """(a, b, cosine) where b is nearer to a than the last of its list, from comparing the vectors around each one."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if last is None else [*last.to_batches(), batch]).combine_chunks()
            old = 0 if last is None else len(last)
            last = table.slice(max(0, len(table) - AROUND + 1))
            centre, member, fresh, bound = (table[c].to_numpy() for c in ("centre", "member", "fresh", "bound"))
            half = table["half"].combine_chunks()
            sizes = np.diff(np.frombuffer(half.buffers()[1], np.int32)[half.offset:half.offset + len(half) + 1])
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                data = half.take(pa.array(own)).buffers()[2]
                unit = np.frombuffer(data, np.float16, len(own) * size // 2).reshape(len(own), -1).astype(np.float32)
                for k in range(1, min(AROUND, len(own))):
                    p, q = own[:-k], own[k:]
                    i = np.flatnonzero((centre[p] == centre[q]) & (fresh[p] | fresh[q]) & (q >= old))
                    cosine = np.einsum("ij,ij->i", unit[i], unit[i + k]).astype(np.float64)
                    p, q = p[i], q[i]
                    for a, b in ((p, q), (q, p)):
                        nearer = cosine > bound[a]
                        yield pa.record_batch([member[a[nearer]], member[b[nearer]], cosine[nearer]], ["a", "b", "cosine"])

    bounds = lists.groupBy("a").agg(F.when(F.count("*") >= NEIGHBOURS, F.min("cosine")).otherwise(-2.0).alias("bound"))
    members = halves.join(bounds.withColumnRenamed("a", "row"), "row").withColumnRenamed("row", "member")
    both = lists.select(F.col("a").alias("centre"), F.col("b").alias("member"), "fresh").unionAll(lists.select("b", "a", "fresh"))
    order = Window.partitionBy("centre").orderBy(F.desc("fresh"), F.xxhash64("centre", "member"))
    around = (both.groupBy("centre", "member").agg(F.max("fresh").alias("fresh"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= AROUND)
              .withColumn("any", F.max("fresh").over(Window.partitionBy("centre"))).where("any").select("centre", "member", "fresh"))
    return (around.join(members, "member").repartition("centre").sortWithinPartitions("centre")
            .select("centre", "member", "fresh", "bound", "half").mapInArrow(compare, "a long, b long, cosine double"))


def _refined(lists: DataFrame, halves: DataFrame) -> DataFrame:
    """``lists`` after comparing neighbours of one vector with each other until hardly any list changes."""
    while True:
        offers = _offers(lists, halves).withColumn("fresh", F.lit(True))
        lists = stored(_nearest(lists.withColumn("fresh", F.lit(False)).unionAll(offers)), "vector-neighbours")
        size, fresh = lists.agg(F.count("*"), F.count_if("fresh")).first()
        if fresh <= CHANGING * size:
            return lists


def _links(lists: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """(a, b) of neighbours that link."""
    pairs = (lists.where(F.col("cosine") >= threshold - ROUNDING)
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    left = units.select(F.col("row").alias("a"), F.col("unit").alias("x"))
    right = units.select(F.col("row").alias("b"), F.col("unit").alias("y"))
    cosine = F.aggregate(F.zip_with("x", "y", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return pairs.join(left, "a").join(right, "b").where(cosine >= threshold).select("a", "b")


def _links_in_groups(units: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(row, n_links) from comparing each connected group with itself, in pairs of blocks of bounded size."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (groups.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")))
              .join(units, "row").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "own", "row", "unit"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        unit, own = np.stack(rows["unit"].to_numpy()), rows["own"].to_numpy()
        first, second = own == rows["p"].iat[0], own == rows["q"].iat[0]
        near = unit[first] @ unit[second].T >= threshold
        if rows["p"].iat[0] == rows["q"].iat[0]:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"row": rows["row"], "n": near.sum(1)})
        n = np.zeros(len(rows), np.int64)
        n[first], n[second] = near.sum(1), near.sum(0)
        return pd.DataFrame({"row": rows["row"], "n": n})

    return (placed.groupBy("component", "p", "q").applyInPandas(count, "row long, n long")
            .groupBy("row").agg(F.sum("n").alias("n_links")))


class Audit(NamedTuple):
    """Average part found of a vector's links, where they fit in a list and where they don't, and whether enough were audited."""

    few: float
    many: float
    enough: bool


def audit(units: DataFrame, counted: DataFrame, threshold: float = THRESHOLD, audited: int = AUDITED) -> Audit:
    """How much ``counted`` (row, n_links) holds of the links that some vectors have with all others.

    Each vector counts once, so that a large group can't hide what small ones miss.  Where links are rare, more are audited.
    """
    some = units.orderBy(F.xxhash64("row")).limit(audited).toPandas()
    spaces = {s: (np.stack(g["unit"].to_numpy()), g["row"].to_numpy()) for s, g in some.groupby("space")}
    shared = units.sparkSession.sparkContext.broadcast(spaces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces_here = np.array(batch.column(1).to_pylist(), dtype=object)
            for space in set(spaces_here) & shared.value.keys():
                queries, rows = shared.value[space]
                others = _matrix(batch.column(2).take(pa.array(np.flatnonzero(spaces_here == space)))).T
                for first in range(0, len(rows), BLOCK):
                    near = queries[first:first + BLOCK] @ others >= threshold
                    yield pa.record_batch([pa.array(rows[first:first + BLOCK]), pa.array(near.sum(1))], ["row", "n"])

    true = units.mapInArrow(run, "row long, n long").groupBy("row").agg((F.sum("n") - 1).alias("n")).where("n > 0")
    part, few = F.least("n", F.coalesce("n_links", F.lit(0))) / F.col("n"), F.col("n") <= NEIGHBOURS
    found = true.join(counted, "row", "left").agg(F.avg(F.when(few, part)), F.avg(F.when(~few, part)), F.count_if(few)).first()
    enough = found[2] >= ENOUGH or len(some) < audited
    if not enough and audited < MOST:
        return audit(units, counted, threshold, min(4 * audited, MOST))
    return Audit(*(1.0 if x is None else x for x in found[:2]), enough)


def linked_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding, label).

    Rows link if their labels are equal and their cosine is ``threshold`` or more.  ``component_id`` is the smallest vec_id that
    links reach.  NULL labels and vectors that are NULL, zero or hold NULL or non-finite numbers link with nothing, as do
    vectors of different lengths.  Repeated rows link with each other.
    """
    rows = stored(vectors.select("vec_id", "embedding", "label").withColumn("row", F.monotonically_increasing_id()), "vectors")
    units = stored(_units(rows), "unit-vectors")
    halves = stored(_halves(units), "half-vectors")
    lists = connected = before = None
    for attempt in range(ROUNDS):
        found = stored(_along_trees(units, attempt, threshold), "vector-leaves")
        pairs = found.where("cosine IS NOT NULL").withColumn("fresh", F.lit(True))
        lists = stored(_nearest(pairs if lists is None else pairs.unionAll(lists.withColumn("fresh", F.lit(False)))), "vector-neighbours")
        lists = _refined(lists, halves)
        joined = found.where("cosine IS NULL").select("a", "b").unionAll(_links(lists, units, threshold))
        connected = stored(joined if connected is None else joined.unionAll(connected).distinct(), "vector-edges")
        groups = stored(connected_components(connected).withColumnRenamed("node", "row"), "vector-groups")
        counted = stored(_links_in_groups(units, groups, threshold), "vector-links")
        part = audit(units, counted, threshold)
        n = counted.agg(F.sum("n_links")).first()[0] or 0
        # Where links are too rare to judge by, a round of new trees has to find nothing new.
        if min(part.few, part.many) >= RECALL and (part.enough or n == before):
            break
        before = n
    else:
        raise RuntimeError(f"links found after {ROUNDS} rounds: {part.few:.1%} in small groups, {part.many:.1%} in large ones")
    named = groups.join(rows.select("row", "vec_id"), "row").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("row", "vec_id").join(groups.join(named, "component"), "row", "left").join(counted, "row", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))
