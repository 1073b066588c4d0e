"""Benchmark passages in documents.

Every window of an item's words is found by its rarest shingle: only that one is looked up in the documents, since a text
without it can't hold the window.  Where it occurs, the window's place follows, and all its words are compared.

Windows are dealt out in blocks of at most about ``BLOCK`` rows.  A block is small enough to send to every task whatever the
size of the benchmark; a larger benchmark takes more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import stored
from cellar.llm.words import ALPHANUMERIC, runs_of, text_slices, word_hashes, word_spans

WINDOW = 10
SHINGLE = 3
BLOCK = 200_000

_FLAG_BITS = 22


def _windows(items: DataFrame, window: int) -> DataFrame:
    """(item, words) per window: the hashes of ``window`` consecutive words, or of all words of a shorter item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, ends in text_slices(batch.column(1)):
                first, stop, rows = word_spans(data, ends, ALPHANUMERIC)
                words = word_hashes(data, first, stop).view(np.int64)
                ids, windows = [], []
                for i, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
                    for start in range(a, max(b - window, a) + 1 if b > a else a):
                        ids.append(row + i)
                        windows.append(words[start:min(start + window, b)])
                yield pa.record_batch([batch.column(0).take(pa.array(ids, pa.int64())),
                                       pa.array(windows, pa.list_(pa.int64()))], ["item", "words"])

    return (items.select(F.col("item_id").cast("string"), "text").mapInArrow(run, "item string, words array<long>")
            .distinct())


class Block:
    """Windows sorted by their looked-up shingle, with a bit table that most other shingles fail."""

    def __init__(self, items: list[str | None], windows: list[list[int]], window: int) -> None:
        self.items = np.array(items, dtype=object)
        self.lengths = np.array([len(w) for w in windows])
        self.words = np.zeros((len(windows), window), dtype=np.uint64)
        for row, w in zip(self.words, windows):
            row[:len(w)] = np.array(w, dtype=np.int64).view(np.uint64)
        self.sizes = np.minimum(self.lengths, SHINGLE)
        self.offsets = np.zeros(len(windows), dtype=np.int64)
        self.index: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def shingles(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per shingle size: all (shingle, window, offset) of the windows."""
        out = {}
        for size in np.unique(self.sizes).tolist():
            rows = np.flatnonzero(self.sizes == size)
            each = [runs_of(self.words[r, :self.lengths[r]], size) for r in rows.tolist()]
            counts = [len(e) for e in each]
            out[size] = (np.concatenate(each), np.repeat(rows, counts), np.concatenate([np.arange(c) for c in counts]))
        return out

    def look_up(self, shingles: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Block:
        """Set the shingles that the documents are searched for."""
        for size, (keys, rows, offsets) in shingles.items():
            order = np.argsort(keys, kind="stable")
            flags = np.zeros(1 << _FLAG_BITS, dtype=bool)
            flags[(keys >> np.uint64(64 - _FLAG_BITS)).astype(np.int64)] = True
            self.index[size] = (keys[order], np.stack([rows[order], offsets[order]]), flags)
        return self

    def found(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(positions in ``words``, first and end in the index) of looked-up shingles, per shingle size."""
        for size, (keys, _, flags) in self.index.items():
            runs = runs_of(words, size)
            at = np.flatnonzero(flags[(runs >> np.uint64(64 - _FLAG_BITS)).astype(np.int64)])
            low = np.searchsorted(keys, runs[at], side="left")
            high = np.searchsorted(keys, runs[at], side="right")
            real = high > low
            yield size, (at[real], low[real], high[real])

    def matches(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every window that occurs within one of the texts that ``rows`` delimits."""
        starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, (at, low, high) in self.found(words):
            counts = high - low
            entry = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            window, offset = self.index[size][1][:, entry]
            begin = np.repeat(at, counts) - offset
            text = np.searchsorted(rows, np.repeat(at, counts), side="right")
            fits = (begin >= rows[text - 1]) & (begin + self.lengths[window] <= rows[text])
            begin, window = begin[fits], window[fits]
            for k in range(self.words.shape[1]):
                same = (k >= self.lengths[window]) | (words[np.minimum(begin + k, len(words) - 1)] == self.words[window, k])
                begin, window = begin[same], window[same]
            starts.append(begin)
            windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)


def _rarest(docs: DataFrame, block: Block) -> Block:
    """Choose per window the shingle with the fewest occurrences in all documents."""
    every = block.shingles()
    block.look_up(every)
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), np.int64) for size, (keys, _, _) in shared.value.index.items()}
        for batch in batches:
            for _, data, ends in text_slices(batch.column(0)):
                first, stop, _ = word_spans(data, ends, ALPHANUMERIC)
                for size, (_, low, _) in shared.value.found(word_hashes(data, first, stop)):
                    totals[size] += np.bincount(low, minlength=len(totals[size]))
        for size, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(np.full(len(at), size)), pa.array(at), pa.array(counts[at])],
                                  ["size", "entry", "n"])

    counted = docs.select("text").mapInArrow(run, "size long, entry long, n long").groupBy("size", "entry").agg(F.sum("n"))
    frequency = {size: np.zeros(len(keys), np.int64) for size, (keys, _, _) in block.index.items()}
    found = counted.toDF("size", "entry", "n").toArrow()  # at most one row for each shingle of the block
    for size in frequency:
        own = found.filter(pc.equal(found["size"], size))
        frequency[size][own["entry"].to_numpy()] = own["n"].to_numpy()
    chosen = {}
    for size, (keys, rows, offsets) in every.items():
        counts = frequency[size][np.searchsorted(block.index[size][0], keys, side="left")]
        order = np.lexsort((keys, counts, rows))
        best = order[np.unique(rows[order], return_index=True)[1]]
        chosen[size] = (keys[best], rows[best], offsets[best])
    return block.look_up(chosen)


def _mark(docs: DataFrame, block: Block) -> DataFrame:
    """Add a block's occurrences to the columns ``word_count``, ``hits`` and ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(block)
    names = docs.columns
    text, hits, items = (names.index(c) for c in ("text", "hits", "items"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known_hits, known_items = batch.column(hits).to_pylist(), batch.column(items).to_pylist()
            counts, all_hits, all_items = [], [], []
            for row, data, ends in text_slices(batch.column(text)):
                first, stop, rows = word_spans(data, ends, ALPHANUMERIC)
                start, window = shared.value.matches(word_hashes(data, first, stop), rows)
                owner = np.searchsorted(rows, start, side="right") - 1
                order = np.argsort(owner, kind="stable")
                parts = np.searchsorted(owner[order], np.arange(len(rows)))
                counts += np.diff(rows).tolist()
                for i in range(len(rows) - 1):
                    old, own = known_hits[row + i], order[parts[i]:parts[i + 1]]
                    if len(own):
                        spans = {(s, s + n) for s, n in zip((start[own] - rows[i]).tolist(),
                                                            shared.value.lengths[window[own]].tolist())}
                        old = _joined(spans | {(h["first"], h["end"]) for h in old})
                    all_hits.append(old)
                    all_items.append(sorted({x for x in shared.value.items[window[own]] if x is not None}
                                            | set(known_items[row + i])))
            new = {"word_count": pa.array(counts, pa.int64()), "items": pa.array(all_items, pa.list_(pa.string())),
                   "hits": pa.array(all_hits, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))}
            yield pa.record_batch([new.get(c, batch.column(i)) for i, c in enumerate(names)], names)

    return docs.mapInArrow(run, docs.schema)


def _joined(spans: set[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and adjacent spans as one."""
    out: list[dict[str, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"first": first, "end": end})
    return out


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """``docs`` with the columns ``word_count``, ``hits`` and ``items``; columns of these names are replaced.

    ``hits`` are the maximal spans (first, end) of words that lie in any occurrence of an item's window: ``window``
    consecutive words, or all words of a shorter item.  ``items`` are the ids of the items found, as sorted strings.  Words
    are runs of ASCII letters, digits and any characters beyond ASCII, with A-Z as a-z.  NULL texts have no words, items
    without words are found nowhere, and an item without id marks words but isn't listed.  Equal items are all listed.
    """
    windows = stored(_windows(items, window), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block))
    docs = docs.drop("word_count", "hits", "items").select(
        "*", F.lit(0).cast("long").alias("word_count"), F.array().cast("array<struct<first: long, end: long>>").alias("hits"),
        F.array().cast("array<string>").alias("items"))
    texts = docs.select("text")
    for k in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == k).toArrow()
        part = Block(rows["item"].to_pylist(), rows["words"].to_pylist(), window)
        docs = _mark(docs, _rarest(texts, part) if len(part.items) else part)
    return docs
