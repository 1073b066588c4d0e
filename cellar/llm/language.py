"""Language identification with error-correcting output codes.

Each language has a codeword.  For each bit a linear classifier over hashed letter trigrams tells the languages with a 1 from
those with a 0.  Decoding takes the codeword with the smallest loss, in which a bit weighs as much as its classifier separates
the languages, so a few wrong bits don't change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.llm.words import text_slices

FEATURES = 1 << 14
#: Two languages are as good as equal if the better one's share of the score is below this.
CLEAR = 0.75
#: Trigrams beyond this number don't add to the certainty.
EVIDENCE = 60

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[:65] = 32
_FOLDED[[91, 92, 93, 94, 95, 96, 123, 124, 125, 126, 127]] = 32


def _trigrams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(feature, text) per trigram of letters and gaps; a text begins and ends with a gap."""
    rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    folded = np.append(_FOLDED[data], np.uint32(32))
    before, after = np.concatenate([[np.uint32(32)], folded[:-2]]), folded[1:].copy()
    starts, stops = ends[:-1], ends[1:]
    full = starts < stops
    before[starts[full]] = 32
    after[stops[full] - 1] = 32
    here = folded[:-1]
    key = ((before * np.uint32(0x9E3779B1)) ^ (here * np.uint32(0x85EBCA77))) * np.uint32(0xC2B2AE3D) + after
    key = (key ^ (key >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    letters = here != 32
    return (key[letters] >> np.uint32(18)).astype(np.int64), rows[letters]


def feature_counts(labelled: DataFrame) -> DataFrame:
    """(lang, feature, n) over all rows (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                total = totals.setdefault(lang, np.zeros(FEATURES, np.int64))
                for _, data, ends in text_slices(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                    total += np.bincount(_trigrams(data, ends)[0], minlength=FEATURES)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])],
                                  ["lang", "feature", "n"])

    return (labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
            .mapInArrow(run, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language; of 200 drawn codes, the one whose closest two rows differ most."""
    bits = max(7, int(np.ceil(10 * np.log2(max(languages, 2)))))
    random, best, distance = np.random.Generator(np.random.PCG64(7)), None, -1
    for _ in range(200):
        code = random.choice([-1, 1], (languages, bits))
        flat = np.abs(code.sum(0)) == languages
        code[0, flat] *= -1  # a bit that all languages share tells nothing
        apart = (bits - code @ code.T) // 2 + np.eye(languages, dtype=int) * bits
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


class Model:
    """One linear classifier per bit, from the trigram counts of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages = languages
        self.code = codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        ones, zeros = self.code.T > 0, self.code.T < 0
        mean = lambda side: side @ shares / np.maximum(side.sum(1, keepdims=True), 1)
        self.weights = np.log(np.maximum(mean(ones), 1e-9) / np.maximum(mean(zeros), 1e-9))
        if len(languages) == 1:
            self.weights[:] = 0
        separation = np.minimum.reduce(self.code * (shares @ self.weights.T))
        self.trust = np.maximum(separation, 0.01) / np.maximum(separation, 0.01).mean()

    def shares(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Per text the share of each language in the score."""
        features, rows = _trigrams(data, ends)
        texts = len(ends) - 1
        n = np.bincount(rows, minlength=texts)
        margins = np.stack([np.bincount(rows, weights=w[features], minlength=texts) for w in self.weights], 1)
        margins = margins * (np.minimum(n, EVIDENCE) / np.maximum(n, 1))[:, None]
        losses = np.stack([(np.logaddexp(0, -word * margins) * self.trust).mean(1) for word in self.code], 1)
        scores = np.exp(losses.min(1, keepdims=True) - losses)
        return scores / scores.sum(1, keepdims=True)


def identified_documents(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``; columns of these names are replaced.

    The model learns from every row of ``labelled`` (lang, text) that has both; only ``text`` is read to predict.  ``lang_pred``
    is ``und``, with a score of 0, for NULL, for texts without a letter, and if nothing was learned.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    rows = feature_counts(labelled).toPandas()  # at most FEATURES rows per language
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), FEATURES))
    counts[rows["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int), rows["feature"].to_numpy(int)] = rows["n"]
    shared = docs.sparkSession.sparkContext.broadcast(Model(languages, counts) if languages else None)
    marked = docs.withColumn("ambiguous", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    names, text_at = docs.columns, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            has_letters = batch.column(len(names)).to_pylist()
            found, scores = [], []
            for _, data, ends in text_slices(batch.column(text_at)) if model else ():
                shares = model.shares(data, ends)
                found += [model.languages[i] for i in shares.argmax(1).tolist()]
                scores += shares.max(1).tolist()
            known = [bool(model) and x for x in has_letters]
            found = [x if k else "und" for x, k in zip(found or known, known)]
            scores = [x if k else 0.0 for x, k in zip(scores or known, known)]
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                                   pa.array([x < CLEAR for x in scores], pa.bool_())],
                                  [*names, "lang_pred", "score", "ambiguous"])

    return marked.mapInArrow(run, T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()),
                                                T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())]))
