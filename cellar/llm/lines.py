"""Removal of lines that many documents repeat, such as notices and menus.

Line keys live in levelled runs: each batch of documents is anti-joined with the runs there are, its new keys become a
run of their own, and its known keys only add to their counts.  When a level has ``FANOUT`` runs they are merged into
one run of the next level, so a key is rewritten once per level however many batches come.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import stored

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
FANOUT = 3

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACE = " \t\n\x0b\x0c\r"


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(_SPACE))


def line_key(line: Column) -> Column:
    """16 bytes that stand for a line without outer white space, A-Z as a-z."""
    line = _stripped(line)
    ascii_only = F.octet_length(line) == F.length(line)
    lowered = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _UPPER.lower()))
    return F.unhex(F.md5(lowered.cast("binary")))


class LineRuns:
    """Levelled runs (key, documents, last): how many documents hold a line, and the largest of their ids."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]
        self.again: list[DataFrame] = []

    def runs(self) -> DataFrame | None:
        every = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionAll, every) if every else None

    def add(self, lines: DataFrame) -> None:
        """Take in a batch (key, doc_id) of documents that no earlier batch held."""
        own = (lines.distinct().groupBy("key")
               .agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("last")))
        known = self.runs()
        if known is not None:
            own = stored(own.join(known.select("key", F.lit(True).alias("known")), "key", "left"), "line-batch")
            self.again.append(own.where("known").drop("known"))
            own = own.where("known IS NULL").drop("known")
        self.levels[0].append(self._sorted(own))
        for level, runs in enumerate(self.levels):
            if len(runs) >= FANOUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._sorted(reduce(DataFrame.unionAll, runs)))
                self.levels[level] = []

    @staticmethod
    def _sorted(run: DataFrame) -> DataFrame:
        return stored(run.repartition("key").sortWithinPartitions("key"), "line-run")

    def repeated(self, min_documents: int) -> DataFrame:
        """(key, last) of the lines that at least ``min_documents`` documents hold."""
        runs = self.runs()
        if self.again:
            more = (reduce(DataFrame.unionAll, self.again).groupBy("key")
                    .agg(F.sum("documents").alias("more"), F.max("last").alias("later")))
            runs = (runs.join(more, "key", "left")
                    .select("key", (F.col("documents") + F.coalesce("more", F.lit(0))).alias("documents"),
                            F.greatest("last", "later").alias("last")))
        return runs.where(F.col("documents") >= min_documents).select("key", "last")


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                           batches: int = BATCHES) -> DataFrame:
    """``docs`` with ``text`` less its repeated lines, and columns ``lines_before`` and ``lines_dropped``.

    Lines end at a newline.  A line of at least ``min_chars`` characters that ``min_documents`` documents hold, without
    regard to outer white space or the case of A-Z, stays only in the largest doc_id that holds it.  NULL and empty texts are
    one empty line.  Rows with one doc_id are one document; a row without doc_id counts for nothing and keeps its lines.
    """
    line = F.explode(F.split("text", "\n")).alias("line")
    lines = (docs.where("doc_id IS NOT NULL").select("doc_id", line)
             .where(F.length(_stripped(F.col("line"))) >= min_chars)
             .select("doc_id", line_key(F.col("line")).alias("key"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")))
    lines = stored(lines, "lines")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("key", "doc_id"))
    # Stored first, so that the join has a stage of its own, where Spark can split a line that very many documents hold.
    repeated = stored(runs.repeated(min_documents), "repeated-lines")
    drops = (lines.join(repeated, "key").where("doc_id != last")
             .groupBy("doc_id").agg(F.collect_set("key").alias("dropped_keys")))
    every = F.split(F.coalesce("text", F.lit("")), "\n")
    kept = F.filter(every, lambda x: (F.length(_stripped(x)) < min_chars)
                    | ~F.array_contains("dropped_keys", line_key(x)))
    marked = docs.join(drops, "doc_id", "left").withColumn(
        "kept_lines", F.when(F.col("dropped_keys").isNull(), every).otherwise(kept))
    return marked.select(*[F.array_join("kept_lines", "\n").alias("text") if c == "text" else F.col(c) for c in docs.columns],
                         F.size(every).alias("lines_before"), (F.size(every) - F.size("kept_lines")).alias("lines_dropped"))
