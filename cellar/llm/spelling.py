"""Spelling variants: words that differ by one letter, and the far more frequent word that each one probably stands for.

The index is sliced by bits.  For every place and letter it keeps a set of the words that have this letter there, one bit a word.  A
word is looked up letter by letter.  Four sets follow it at once: words that agree so far, and those with one letter replaced, added or
left out, which are read in step, one place ahead or one behind.  One operation on 64-bit integers moves 64 words on.

Words are only looked up among those that share most of their letters: one of two near words, cut into pieces, agrees with the other on
all pieces but one.  Where too many words share the same pieces, the remaining piece is cut again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import stored

LETTERS = "[a-z\\u00C0-\\u00FF]+"
#: Pieces that a word is cut into, and words that may share the same other pieces.
PIECES, SHARING = 3, 4_096
#: Words that a task indexes at once, and bytes of such an index.
INDEXED, INDEX_BYTES = 65_536, 1 << 26


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in the texts of ``docs``, A-Z as a-z; NULL and empty texts have none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def _cut(start: Column, end: Column) -> Column:
    """The places ``start`` to ``end`` as up to ``PIECES`` pieces of about equal length, each (start, end)."""
    bounds = [start + F.floor((end - start) * i / PIECES).cast("int") for i in range(PIECES + 1)]
    return F.filter(F.array(*[F.struct(a.alias("start"), b.alias("end")) for a, b in zip(bounds, bounds[1:])]), lambda p: p.start < p.end)


def _with_key(words: DataFrame) -> DataFrame:
    """Add ``key``: the letters outside the piece that may differ, for words of ``shorter`` letters or one more."""
    after = F.col("shorter") - F.col("piece.end")
    outside = F.concat(F.expr("left(word, piece.start)"), F.lit(" "), F.when(after > 0, F.expr("right(word, shorter - piece.end)")).otherwise(""))
    return words.withColumn("key", F.xxhash64("shorter", "piece", outside))


def sharing_groups(words: DataFrame, most: int) -> DataFrame:
    """(shorter, piece, key, word, n): ``words`` (word, n) by the letters outside one piece; near words meet in one group.

    Groups of more than ``most`` words are cut at shorter pieces, down to single letters.
    """
    size = F.length("word")
    waiting = words.withColumn("shorter", F.explode(F.array(size, size - 1))).where("shorter > 0")
    waiting = _with_key(waiting.withColumn("piece", F.explode(_cut(F.lit(0), F.col("shorter")))))
    done = None
    while True:
        waiting = stored(waiting, "spelling-groups")
        large = waiting.groupBy("key").count().where(F.col("count") > most).select("key")
        large = stored(waiting.where("piece.end - piece.start > 1").select("key").distinct().join(large, "key"), "large-groups")
        if large.isEmpty():
            return waiting if done is None else done.unionByName(waiting)
        small = waiting.join(large, "key", "left_anti")
        done = small if done is None else done.unionByName(small)
        again = waiting.join(large, "key", "left_semi").drop("key")
        waiting = _with_key(again.withColumn("piece", F.explode(_cut(F.col("piece.start"), F.col("piece.end")))))


class Index:
    """Words ``codes`` (one row each, 0 past the end) of length ``shorter`` or one more, sliced by place, letter and block of 64."""

    def __init__(self, codes: np.ndarray, shorter: int):
        letters, self.letter = np.unique(codes, return_inverse=True)
        self.letter = self.letter.reshape(codes.shape).astype(np.int32)
        self.shorter, self.long = shorter, codes[:, shorter] > 0
        blocks = -(-len(codes) // 64)
        self.bits = np.zeros((codes.shape[1] + 1, len(letters), blocks), np.uint64)
        self.longer = np.zeros(blocks, np.uint64)
        place = np.arange(codes.shape[1])
        for bit in range(min(64, len(codes))):
            here = self.letter[bit::64]
            self.bits[place, here, np.arange(len(here))[:, None]] |= np.uint64(1 << bit)
            self.longer[:len(here)] |= self.long[bit::64].astype(np.uint64) << np.uint64(bit)

    def near(self, word: np.ndarray, block: np.ndarray) -> np.ndarray:
        """For each pair of a word and a block, the words of the block that are one letter away, as bits."""
        every = np.uint64(0xFFFFFFFFFFFFFFFF)
        long = self.long[word]
        same = np.full(len(word), every)
        replaced, added, left_out = (np.zeros(len(word), np.uint64) for _ in range(3))
        for i in range(self.shorter + 1):
            # The last letter of the longer words; the shorter ones have ended.
            going = long if i == self.shorter else slice(None)
            letter, b = self.letter[word[going], i], block[going]
            here, ahead = self.bits[i, letter, b], self.bits[i + 1, letter, b]
            behind = self.bits[i - 1, letter, b] if i else np.uint64(0)
            agreed = same[going]
            added[going] = (added[going] | agreed) & ahead
            left_out[going] = left_out[going] & behind | agreed
            replaced[going] = replaced[going] & here | agreed & ~here
            same[going] = agreed & here
        longer = self.longer[block]
        # Two longer words are compared where they are the shorter ones.  A letter can be added at the very end, too.
        return np.where(long, left_out & ~longer, replaced & ~longer | (added | same) & longer)


def _codes(words: pa.Array, width: int) -> np.ndarray:
    """Code points of ``words``, 0 past the end of each."""
    return np.array(words.to_pylist(), dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)


def _pairs(groups: pa.Table, shorter: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (a, b) of near words among ``groups``, which are sorted by key, each pair both ways and in one group only."""
    codes = _codes(groups["word"].combine_chunks(), shorter + 1)
    key = groups["key"].to_numpy()
    index = Index(codes, shorter)
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    group = np.cumsum(np.append(True, key[1:] != key[:-1])) - 1
    first, last = new[group], np.append(new[1:], len(key))[group]
    n = (last - 1) // 64 - first // 64 + 1
    n[last - first < 2] = 0
    start, end = (groups[c].to_numpy() for c in ("start", "end"))
    ends = np.cumsum(n)
    done = 0
    while done < len(key):
        stop = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + INDEXED, side="right")))
        own = np.arange(done, stop)
        word = np.repeat(own, n[own])
        block = first[word] // 64 + np.arange(len(word)) - np.repeat(np.cumsum(n[own]) - n[own], n[own])
        found = index.near(word, block)
        some = np.flatnonzero(found)
        bits = np.unpackbits(found[some].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(bits)
        a, b = word[some[at]], block[some[at]] * 64 + bit
        inside = (b >= first[a]) & (b < last[a])
        a, b = a[inside], b[inside]
        # Near words can share more than one piece; they count in the one where they first differ.
        differ = np.minimum((codes[a] != codes[b]).argmax(1), shorter - 1)
        once = (differ >= start[a]) & (differ < end[a])
        yield a[once], b[once]
        done = stop


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by (shorter, key) in tables that hold whole groups of one length and, beyond a single group, bounded indexes."""
    waiting = None
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting = pa.Table.from_batches([*(waiting.to_batches() if waiting is not None else []), batch])
        if waiting is None or not len(waiting):
            continue
        shorter, key = waiting["shorter"].to_numpy(), waiting["key"].to_numpy()
        first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (shorter[1:] != shorter[:-1])))
        # The last group may go on in the next batch.
        bounds = first if batch is not None else np.append(first, len(key))
        i = 0
        while i < len(bounds) - 1:
            length = int(shorter[bounds[i]])
            most = min(INDEXED, INDEX_BYTES // (8 * length))
            fits = int(np.searchsorted(bounds, bounds[i] + most, side="right")) - 1
            same = int(np.searchsorted(shorter[first], length, side="right"))
            j = min(max(fits, i + 1), same, len(bounds) - 1)
            yield waiting.slice(bounds[i], bounds[j] - bounds[i])
            i = j
        waiting = waiting.slice(bounds[-1])


def near_words(groups: DataFrame) -> DataFrame:
    """(word, near, near_n) for every pair of near words in ``groups`` (see :func:`sharing_groups`), both ways."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            word, n = table["word"].combine_chunks(), table["n"].combine_chunks()
            for a, b in _pairs(table, table["shorter"][0].as_py()):
                yield pa.record_batch([word.take(pa.array(a)), word.take(pa.array(b)), n.take(pa.array(b))], ["word", "near", "near_n"])

    flat = groups.select("shorter", "key", F.col("piece.start").alias("start"), F.col("piece.end").alias("end"), "word", "n")
    return (flat.repartition("shorter", "key").sortWithinPartitions("shorter", "key")
            .mapInArrow(run, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of ``forms`` (word, form) that begins at each word ends."""
    roots = stored(forms.toDF("word", "root"), "spelling-roots")
    while True:
        # Every pass doubles the steps that a row spans.  Counts grow along a chain, so it is short and has an end.
        on = roots.toDF("root", "next")
        if roots.join(on, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the different ``word`` values of ``words``, one row an occurrence.

    Only words of at least ``shortest`` letters and ``least`` occurrences (``n``) are looked at.  Near words differ by exactly one letter
    replaced, added or left out; ``n_near`` counts them.  ``form`` is the near word with most occurrences (``form_n``), ties by the
    smaller one, if it has at least ``ratio`` (more than 1) times as many as the word; else NULL.  ``root`` follows forms to the last one
    and is the word itself if it has none.  Letters are code points.  NULL and empty words don't count; no words give no rows.
    """
    if ratio <= 1:
        raise ValueError("a form has to be more frequent than its variants")
    counted = words.where(F.length("word") >= max(shortest, 1)).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counted = stored(counted, "word-counts")
    near = (near_words(sharing_groups(counted, SHARING)).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("most")))
    form_n = F.when(-F.col("most.n") >= ratio * F.col("n"), -F.col("most.n"))
    judged = counted.join(near, "word", "left").select(
        "word", F.when(form_n.isNotNull(), F.col("most.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        form_n.alias("form_n"))
    judged = stored(judged, "spelling-forms")
    return judged.join(_roots(judged.where("form IS NOT NULL").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
