"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact and never compares all members of a group:

1. Documents with equal shingle sets become one *set*.
2. A set with too many shingles of its own can't reach the threshold.  That is counted over a fixed part of the hash
   range, which most sets don't pass; only the rest go on with all their shingles.
3. Shingles are ordered by rarity.  Two similar sets share one of their first few shingles.
4. The order of hashes is cut into fragments.  The sum of the smaller shingle counts per fragment bounds the overlap of a
   pair.  (Fragments of the order of rarity would bound less: unlike texts have as many rare shingles.)  The overlaps
   themselves are counted in groups of their own for each part of the order, and then added up per pair.
5. First each set is compared only with one other: of the sets with the fewest shingles of their own, as a text has
   that the others were copied from, the one it shares most of its first shingles with.  What is then connected needs
   no more comparisons; all other pairs that the bounds allow are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import connected_components, stored
from cellar.llm.words import mix, shingle_sets

WORDS = 5
PERCENT = 80
#: Fragments of the order of shingles that bound an overlap, and parts in which it is counted.
FRAGMENTS, PARTS = 64, 8
#: Part of the hash range over which shingles that only one set has are counted first.
FIRST_PART = 0.4


def _set_id(shingles: np.ndarray) -> int:
    """A number for a set of shingles: equal for equal sets."""
    return int(mix(mix(shingles + np.uint64(len(shingles))).sum(keepdims=True)).view(np.int64)[0])


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, set_id, n_shingles) per document; set_id is NULL for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_id(s) if len(s) else None) for s in shingle_sets(batch.column(1), words)]
            yield pa.record_batch([batch.column(0), pa.array([i for _, i in sets], pa.int64()),
                                   pa.array([n for n, _ in sets], pa.int64())], ["doc_id", "set_id", "n_shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, set_id long, n_shingles long")


def _first_part(docs: DataFrame, words: int) -> DataFrame:
    """(set_id, shingle) for the shingles in the first part of the hash range."""
    end = np.uint64(int(FIRST_PART * 2.0 ** 64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = [], []
            for s in shingle_sets(batch.column(0), words):
                if len(s):
                    ids.append(_set_id(s))
                    parts.append(s[:np.searchsorted(s, end)])
            if ids:
                yield pa.record_batch([np.repeat(np.array(ids, np.int64), [len(p) for p in parts]),
                                       np.concatenate(parts).view(np.int64)], ["set_id", "shingle"])

    return docs.select("text").mapInArrow(run, "set_id long, shingle long")


def _whole_sets(docs: DataFrame, words: int) -> DataFrame:
    """(set_id, shingles) per document with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column(0), words) if len(s)]
            yield pa.record_batch([pa.array([_set_id(s) for s in sets], pa.int64()),
                                   pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                  ["set_id", "shingles"])

    return docs.select("text").mapInArrow(run, "set_id long, shingles array<long>")


def _may_differ(n: Column, percent: int) -> Column:
    """How many of ``n`` shingles a similar set may lack."""
    return n - F.ceil(n * percent / 100)


def _candidate_sets(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """(set_id, n, shingles) of the sets that are not ruled out by shingles of their own."""
    own = (_first_part(docs, words).groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
           .where("set_id = last").groupBy("set_id").agg(F.count("*").alias("own")))
    left = stored(sets.where("set_id IS NOT NULL").groupBy("set_id")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
                  .join(own, "set_id", "left")
                  .where(F.coalesce("own", F.lit(0)) <= _may_differ(F.col("n"), percent))
                  .select("set_id", "doc_id", "n"), "similar-left")
    # The ids grow with the corpus, so they aren't sent to every task, however few they are in a small one.
    texts = docs.select("doc_id", "text").join(left.select("doc_id").hint("merge"), "doc_id", "left_semi")
    whole = _whole_sets(texts, words).groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    return stored(left.select("set_id", "n").join(whole, "set_id"), "similar-sets")


def _ranked(sets: DataFrame, percent: int) -> DataFrame:
    """Per set its shared shingles by fragment, their counts, and its first shingles in the order of rarity.

    ``first`` holds (shingle, place); places count the set's own shingles, which are the rarest.
    """
    each = sets.select("set_id", "n", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    rows = (each.join(shared, "shingle").groupBy("set_id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).getField("shingle").alias("shared"))
            .where(F.col("n") - F.size("shared") <= _may_differ(F.col("n"), percent))
            .select("set_id", "n", "shared", (_may_differ(F.col("n"), percent) + 1).cast("long").alias("end")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = (np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(64 - (FRAGMENTS - 1).bit_length()))
        for batch in batches:
            fragments, counts, alone, first = [], [], [], []
            for n, shared, end in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                shared = np.array(shared, np.int64)
                own = n - len(shared)
                alone.append(own)
                ordered = np.sort(shared.view(np.uint64))
                parts = [x.view(np.int64) for x in np.split(ordered, np.searchsorted(ordered, cuts))]
                fragments.append(parts)
                counts.append([len(x) for x in parts])
                first.append([{"shingle": s, "place": own + i} for i, s in enumerate(shared[:end - own].tolist())])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(fragments, pa.list_(pa.list_(pa.int64()))),
                                   pa.array(counts, pa.list_(pa.int32())), pa.array(alone, pa.int64()),
                                   pa.array(first, pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.int64())])))],
                                  ["set_id", "n", "fragments", "counts", "own", "first"])

    return stored(rows.mapInArrow(run, "set_id long, n long, fragments array<array<long>>, counts array<int>, own long, "
                                       "first array<struct<shingle: long, place: long>>"), "similar-ranked")


def _similar(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether an overlap of two sets of ``n`` and ``m`` reaches the threshold."""
    return overlap * (100 + percent) >= (n + m) * percent


def _linked(pairs: DataFrame, ranked: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose overlaps, counted part by part and added up, reach the threshold."""
    size = FRAGMENTS // PARTS
    parts = F.array(*[F.struct(F.lit(k).alias("part"), F.flatten(F.slice("fragments", k * size + 1, size)).alias("shingles")) for k in range(PARTS)])
    pieces = ranked.select("set_id", "n", F.inline(parts)).where(F.size("shingles") > 0)
    counted = (pairs.withColumn("part", F.explode(F.array(*map(F.lit, range(PARTS)))))
               .join(pieces.toDF("a", "na", "part", "xs"), ["a", "part"]).join(pieces.toDF("b", "nb", "part", "ys"), ["b", "part"])
               .select("a", "b", "na", "nb", F.size(F.array_intersect("xs", "ys")).alias("overlap")))
    total = counted.groupBy("a", "b", "na", "nb").agg(F.sum("overlap").alias("overlap"))
    return total.where(_similar(F.col("overlap"), F.col("na"), F.col("nb"), percent)).select("a", "b")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text).

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest doc_id that links reach.  Words are split at white space, with A-Z as a-z.  A text
    of fewer words is one shingle; one without words, or NULL, links with nothing.  Rows that share a doc_id each keep
    their row.  A row without doc_id takes the component of its group.  Other columns are ignored.
    """
    sets = stored(_sets(docs, words), "shingle-sets")
    ranked = _ranked(_candidate_sets(docs, sets, words, percent), percent)
    first = ranked.select("set_id", "n", "own", "counts", F.explode("first").alias("f")).select(
        "set_id", "n", "own", "counts", "f.shingle", "f.place")

    heads = first.groupBy("shingle").agg(F.min(F.struct("own", "set_id")).getField("set_id").alias("a"))
    nearest = (first.select("shingle", F.col("set_id").alias("b")).join(heads, "shingle").where("a != b")
               .groupBy("a", "b").count().groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")))
    links = stored(_linked(nearest, ranked, percent), "similar-near")

    groups = connected_components(links).withColumnRenamed("node", "set_id")
    placed = first.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    x, y = placed.alias("x"), placed.alias("y")
    bound = F.aggregate(F.zip_with("x.counts", "y.counts", lambda p, q: F.least(p, q)), F.lit(0), lambda p, q: p + q)
    n, m = F.col("x.n"), F.col("y.n")
    far = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component"))
                  & (F.least(n, m) * 100 >= F.greatest(n, m) * percent)
                  & _similar((n + m - F.col("x.place") - F.col("y.place")) / 2, n, m, percent)
                  & _similar(bound, n, m, percent))
           .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())
    links = links.unionAll(_linked(far, ranked, percent))

    groups = connected_components(links).withColumnRenamed("node", "set_id")
    members = (sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
               .join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    named = members.join(least, "component").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
