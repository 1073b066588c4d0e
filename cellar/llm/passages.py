"""Removal of byte strings that occur more than once, however long the passages that they are part of.

Each string of ``length`` bytes has an anchor: of the shorter strings within it, the one with the smallest hash.  Equal strings have
equal anchors at the same place, so only strings whose anchor recurs can repeat.  Where anchors recur with equal surroundings,
all strings around them do.  Where the surroundings differ, as at the ends of passages, only those pieces of text are looked at
again with longer anchors, and at last string by string.  Hashes are counted where they are made before they are shuffled, so no
group of copies meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import stored
from cellar.llm.words import byte_run_hashes, text_slices

LENGTH = 400
#: Lengths of the anchors, one after the other, as parts of a string's length; the last is the string itself.
ANCHORS = (0.25, 0.75, 0.95, 1)


def _anchored_runs(data: np.ndarray, ends: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(piece, anchor hash, surroundings hash, first, end) for runs of string starts that share an anchor.

    ``data`` holds pieces of text one after the other, which begin and end at ``ends``; first and end count from a piece's begin.
    """
    hashes = byte_run_hashes(data, anchor)
    bits = np.uint64(max(21, len(data).bit_length()))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes, the leftmost
    width, window = 1, length - anchor + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    piece = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(place)]
    first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(piece, prepend=-1) != 0))
    last = ends[piece[first] + 1] - length + 1  # strings that start here or later leave their piece
    end = np.minimum(np.append(first[1:], len(place)), last)
    first, end = first[first < last], end[first < last]
    around = byte_run_hashes(data, None, first, end + length - 1) + (place[first] - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    begin = ends[piece[first]]
    return piece[first], hashes[place[first]], around, first - begin, end - begin


def _runs(pieces: DataFrame, length: int, anchor: int) -> DataFrame:
    """(document, start, anchor, around, first, end) over all pieces (document, start, content) of at least ``length`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, ends in text_slices(batch.column(2)):
                piece, *found = _anchored_runs(data, ends, length, anchor)
                at = pa.array(piece + row)
                yield pa.record_batch([batch.column(0).take(at), batch.column(1).take(at), *(pa.array(x.view(np.int64)) for x in found)],
                                      ["document", "start", "anchor", "around", "first", "end"])

    return (pieces.where(F.octet_length("content") >= length).select("document", "start", "content")
            .mapInArrow(run, "document long, start long, anchor long, around long, first long, end long"))


def _recurring(runs: DataFrame, key: str) -> DataFrame:
    """The runs whose ``key`` occurs more than once.

    The keys are stored first, since Spark splits a hot key's rows in a join only where no aggregation shares its stage.
    """
    keys = stored(runs.groupBy(key).agg(F.count("*").alias("times")).where("times > 1").select(key), "recurring-keys")
    return runs.join(keys.hint("merge"), key, "left_semi")


def _repeated(pieces: DataFrame, length: int, anchor: int) -> tuple[DataFrame, DataFrame | None]:
    """Runs (document, first, end) of string starts known to repeat, and the pieces that need a longer anchor.

    A string's start lies in one piece at most, so that no string is taken for a copy of itself.
    """
    span = ["document", "start + first AS first", "start + end AS end"]
    runs = stored(_runs(pieces, length, anchor), "anchored-runs")
    if anchor == length:
        return _recurring(runs.drop("around"), "anchor").selectExpr(*span), None
    runs = stored(_recurring(runs, "anchor"), "recurring-anchors")
    # One run of each kind stands for all; those that have recurred already need no answer themselves.
    around = runs.groupBy("anchor", "around").agg(F.min(F.struct("document", "start", "first", "end")).alias("one"))
    several = around.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    opened = (around.join(several, "anchor", "left_semi").groupBy("one.document", "one.start")
              .agg(F.collect_set(F.struct("one.first", "one.end")).alias("runs")).hint("merge"))
    inside = pieces.join(opened, ["document", "start"]).dropDuplicates(["document", "start"])
    return _recurring(runs.drop("anchor"), "around").selectExpr(*span), inside.select(
        "document", "start", "content", F.explode("runs").alias("run")).select(
        "document", (F.col("start") + F.col("run.first")).alias("start"),
        F.expr(f"substring(content, int(run.first) + 1, int(run.end - run.first) + {length - 1})").alias("content"))


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) without the strings that begin in the ``repeated`` runs of starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8) if len(text.as_py()) else np.zeros(0, np.uint8)
                marks = np.zeros(len(data) + 1, np.int64)
                for s in spans or ():
                    marks[s["first"]] += 1
                    marks[s["end"] + length - 1] -= 1
                gone = np.cumsum(marks)[:-1] > 0
                out.append((data[~gone].tobytes(), len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
            kept, *numbers = zip(*out) if out else [[]] * 4
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)],
                                  ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) per row of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes; NULL is empty.  Every byte goes that lies in a string of ``length`` bytes which also starts anywhere
    else, in the same text or another.  ``kept`` is binary, since a cut can split a character.  ``n_spans`` counts the maximal runs
    removed.  Repeated rows are copies like any other.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("content")).withColumn(
        "document", F.xxhash64("doc_id", "content"))
    pieces, found = texts.select("document", F.lit(0).cast("long").alias("start"), "content"), []
    for part in ANCHORS:
        whole, pieces = _repeated(pieces, length, max(1, int(length * part)))
        found.append(whole)
        if pieces is not None:
            pieces = stored(pieces, "open-pieces")
    runs = reduce(DataFrame.unionAll, found)
    repeated = runs.groupBy("document").agg(F.collect_set(F.struct("first", "end")).alias("repeated")).hint("merge")
    return _cut(texts.join(repeated, "document", "left").select("doc_id", "content", "repeated"), length)
