"""Text quality by perplexity under a character n-gram model of trusted text.

The model is interpolated modified Kneser-Ney over real characters, one per language.  All trusted text is counted, and the counts, the
contexts and the shorter n-grams are tables that grow with it.  Texts are scored by looking their n-grams up: in a copy that every task
holds while the model is small enough, else by joining each text's n-gram counts to the model.

Digits count as one character, as does white space.  A word that repeats the one before it is written as a single sign of its own, which
trusted text hardly holds: a word said a thousand times is as unlikely as noise, though its letters are common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.llm.common import stored
from cellar.llm.words import SLICE_BYTES, mix, span_hashes

ORDER = 5
#: N-grams of a model that every task may hold, at 16 bytes each; larger models are joined.
HELD = 4_000_000
#: N-grams that a task counts before it passes them on, and that it takes of a model when that is computed.
COUNTED, GRAMS_PER_TASK = 1_000_000, 100_000
#: A text is rejected beyond ``MARGIN`` times the perplexity that this part of a language's trusted texts stays below.
QUANTILE, MARGIN = 0.99, 1.25

SPACE, DIGIT, CHARACTERS = 32, 48, 0x110000
#: Signs for repeated words, from an area of Unicode that is set aside for private use.
REPEATED, SIGNS = 0xF0000, 65_534
_PLACES = np.random.Generator(np.random.PCG64(20250301)).integers(0, 1 << 63, ORDER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all ``texts`` one after the other, and where each text ends."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).copy()
    ends = np.cumsum([len(t) for t in texts])
    codes[(codes <= 32) | (codes == 0xA0)] = SPACE
    codes[(codes >= 48) & (codes <= 57)] = DIGIT
    inside = np.concatenate([[False], codes != SPACE, [False]])
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = ends[(ends > 0) & (ends < len(codes))]
    begins[cuts], stops[cuts - 1] = inside[cuts + 1], inside[cuts]
    first, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    word, text = span_hashes(codes.astype(np.uint64), first, stop), np.searchsorted(ends, first, side="right")
    again = np.flatnonzero((word[1:] == word[:-1]) & (text[1:] == text[:-1])) + 1
    # Only the sign stays of a repeated word and the space before it.
    edge = np.zeros(len(codes) + 1, np.int64)
    edge[stop[again - 1]] += 1
    edge[stop[again]] -= 1
    kept = np.cumsum(edge[:-1]) == 0
    kept[first[again]] = True
    codes[first[again]] = REPEATED + word[again] % SIGNS
    return codes[kept], np.concatenate([[0], np.cumsum(kept)])[ends]


def keys(grams: np.ndarray) -> np.ndarray:
    """64-bit keys of n-grams, one in each row."""
    total = np.full(len(grams), grams.shape[1], np.uint64)
    for k in range(grams.shape[1]):
        total += grams[:, k].astype(np.uint64) * _PLACES[k]
    return mix(total)


def _places(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that lie within one of ``texts``, one in each row, and where those of each text begin (one more entry)."""
    codes, ends = symbols(texts)
    if len(codes) < ORDER:
        return np.zeros((0, ORDER), np.uint32), np.zeros(len(texts) + 1, np.int64)
    whole = np.ones(len(codes) - ORDER + 1, bool)
    for k in range(1, ORDER):
        cut = ends[:-1] - k
        whole[cut[(cut >= 0) & (cut < len(whole))]] = False
    every = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
    before = np.concatenate([[0], np.cumsum(whole)])
    return every[whole], before[np.minimum(np.concatenate([[0], ends]), len(whole))]


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of ``texts``, each once, and for each place which of them begins there and in which text."""
    every, first = _places(texts)
    _, at, which = np.unique(keys(every), return_index=True, return_inverse=True)
    return np.ascontiguousarray(every[at]), which, np.repeat(np.arange(len(texts)), np.diff(first))


def _slices(langs: pa.Array, texts: pa.Array) -> Iterator[tuple[str, np.ndarray, list[str]]]:
    """(lang, rows, texts) for parts of a batch of one language and bounded size; NULL texts are empty."""
    langs = langs.fill_null("")
    sizes = pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).to_numpy(zero_copy_only=False)
    for lang in pc.unique(langs).to_pylist():
        rows = np.flatnonzero(pc.equal(langs, lang).to_numpy(zero_copy_only=False))
        part = np.cumsum(sizes[rows]) // SLICE_BYTES
        for own in np.split(rows, np.flatnonzero(np.diff(part)) + 1):
            yield lang, own, texts.take(pa.array(own)).fill_null("").to_pylist()


def _counts(trusted: DataFrame) -> DataFrame:
    """(lang, gram, n) over all trusted texts."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, n = (np.concatenate(x) for x in zip(*parts))
        _, at, which = np.unique(keys(grams), return_index=True, return_inverse=True)
        return grams[at], np.bincount(which, n).astype(np.int64)

    def rows(lang: str, parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        grams, n = merged(parts)
        text = np.ascontiguousarray(grams).view(f"<U{ORDER}").ravel()
        return pa.record_batch([pa.array([lang] * len(n), pa.string()), pa.array(text.tolist(), pa.string()), pa.array(n)], ["lang", "gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for lang, _, texts in _slices(batch.column(0), batch.column(1)):
                grams, which, _ = _grams(texts)
                held.setdefault(lang, []).append((grams, np.bincount(which, minlength=len(grams))))
                if sum(len(g) for g, _ in held[lang]) > COUNTED:
                    held[lang] = [merged(held[lang])]
                    if len(held[lang][0][0]) > COUNTED // 2:
                        yield rows(lang, held.pop(lang))
        for lang, parts in held.items():
            yield rows(lang, parts)

    return (trusted.select("lang", "text").mapInArrow(run, "lang string, gram string, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def language_model(counts: DataFrame) -> DataFrame:
    """(lang, gram, p, rest) for every n-gram of ``counts`` (lang, gram, n) and every shorter one that ends it.

    ``p`` is the probability of the last character after the others.  ``rest`` is what an n-gram leaves, as a context, to characters
    not seen after it, to be multiplied by their probability after a shorter context.  The empty n-gram leaves its rest to all
    characters alike.
    """
    level = {ORDER: stored(counts, "language-counts")}
    # A model is much smaller than its texts, and so is the number of tasks that it needs.
    tasks = level[ORDER].count() // GRAMS_PER_TASK + 1
    for k in range(ORDER - 1, 0, -1):
        # How many different characters an n-gram follows tells more of it than how often it occurs.
        level[k] = stored(level[k + 1].groupBy("lang", F.right("gram", F.lit(k)).alias("gram")).agg(F.count("*").alias("n")).coalesce(tasks), "language-counts")
    model = shorter = before = None
    for k in range(1, ORDER + 1):
        times = [F.count_if(F.col("n") == i).alias(f"t{i}") for i in (1, 2, 3, 4)]
        y = F.col("t1") / F.greatest(F.col("t1") + 2 * F.col("t2"), F.lit(1))
        off = [F.when(F.col(f"t{i}") > 0, F.least(F.greatest(i - (i + 1) * y * F.col(f"t{i + 1}") / F.col(f"t{i}"), F.lit(0.01)), F.lit(i - 0.1)))
               .otherwise(0.5).alias(f"d{i}") for i in (1, 2, 3)]
        discounts = level[k].groupBy("lang").agg(*times).select("lang", *off)
        grams = (level[k].join(F.broadcast(discounts), "lang")  # one row per language
                 .withColumn("off", F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3")))
                 .select("lang", "gram", "n", "off", F.left("gram", F.lit(k - 1)).alias("context"), F.right("gram", F.lit(k - 1)).alias("end")))
        contexts = grams.groupBy("lang", "context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("rest"))
        known = grams.join(contexts, ["lang", "context"])
        lower = known.withColumn("q", F.lit(1 / CHARACTERS)) if k == 1 else known.join(shorter.toDF("lang", "end", "q"), ["lang", "end"])
        shorter = stored(lower.select("lang", "gram", ((F.col("n") - F.col("off")) / F.col("total") + F.col("rest") * F.col("q")).alias("p")).coalesce(tasks),
                         "language-level")
        rests = contexts.select("lang", F.col("context").alias("gram"), "rest")
        if k == 1:
            model = rests.select("lang", "gram", F.lit(None).cast("double").alias("p"), "rest")
        else:
            # What a text begins with is a context, though it follows nothing.
            model = model.unionAll(before.join(rests, ["lang", "gram"], "full_outer").select("lang", "gram", "p", "rest"))
        before = shorter
    return stored(model.unionAll(before.select("lang", "gram", "p", F.lit(None).cast("double"))).coalesce(tasks), "language-model")


def _numbered(model: DataFrame) -> DataFrame:
    """(lang, key, p, rest): ``model`` by the keys of its n-grams, with logarithms; a rest of 1 where there is none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.utf8_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for k in np.unique(size).tolist():
                part = batch.take(pa.array(np.flatnonzero(size == k)))
                codes = np.array(part.column(1).to_pylist(), f"<U{max(k, 1)}").view(np.uint32).reshape(len(part), -1)[:, :k]
                yield pa.record_batch([part.column(0), pa.array(keys(codes).view(np.int64)), part.column(2), part.column(3)],
                                      ["lang", "key", "p", "rest"])

    return (model.select("lang", "gram", F.ln("p").cast("float").alias("p"), F.coalesce(F.ln("rest"), F.lit(0.0)).cast("float").alias("rest"))
            .mapInArrow(run, "lang string, key long, p float, rest float"))


class Model:
    """One language's n-grams, sorted by key, and a table that finds most of them in one step."""

    def __init__(self, key: np.ndarray, p: np.ndarray, rest: np.ndarray):
        order = np.argsort(key)
        self.key, self.p, self.rest = key[order], p[order], rest[order]
        self.slot = np.int64((1 << (2 * len(key)).bit_length()) - 1)
        known = np.flatnonzero(~np.isnan(self.p))
        self.slot_key, self.slot_p = np.zeros(self.slot + 1, np.int64), np.full(self.slot + 1, np.nan, np.float32)
        self.slot_key[self.key[known] & self.slot], self.slot_p[self.key[known] & self.slot] = self.key[known], self.p[known]

    def means(self, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean logarithm of the probabilities in each text, whose n-grams begin at ``first``; NaN for none."""
        key = keys(grams).view(np.int64)
        slot = key & self.slot
        logs = np.where(self.slot_key[slot] == key, self.slot_p[slot], np.nan).astype(np.float64)
        missed = np.flatnonzero(np.isnan(logs))
        _, at, which = np.unique(key[missed], return_index=True, return_inverse=True)
        logs[missed] = self.log_probabilities(grams[missed[at]])[which]
        total, n = np.concatenate([[0.0], np.cumsum(logs)])[first], np.diff(first)
        return np.where(n > 0, np.diff(total) / np.maximum(n, 1), np.nan)

    def _find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = keys(grams).view(np.int64)
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return at, self.key[at] == key

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each n-gram's last character after the others."""
        out, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for first in range(grams.shape[1]):
            at, there = self._find(grams[open_, first:])
            there &= ~np.isnan(self.p[at])
            out[open_[there]] += self.p[at[there]]
            open_ = open_[~there]
            at, there = self._find(grams[open_, first:-1])
            out[open_[there]] += self.rest[at[there]]
        out[open_] -= np.log(CHARACTERS)
        return out


def _looked_up(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``docs`` with ``perplexity``, from a copy of the model that every task holds."""
    rows = _numbered(model).toArrow().to_pandas()
    shared = docs.sparkSession.sparkContext.broadcast({lang: tuple(g[c].to_numpy() for c in ("key", "p", "rest")) for lang, g in rows.groupby("lang")})
    names, text_at, lang_at = docs.columns, docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = {lang: Model(*columns) for lang, columns in shared.value.items()}
        for batch in batches:
            out = np.full(batch.num_rows, np.nan)
            for lang, own, texts in _slices(batch.column(lang_at), batch.column(text_at)):
                if lang in models:
                    out[own] = np.exp(-models[lang].means(*_places(texts)))
            yield pa.record_batch([*batch.columns, pa.array(out, from_pandas=True)], [*names, "perplexity"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("perplexity", T.DoubleType())]))


def _joined(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``docs`` with ``perplexity``, from joining the n-gram counts of each text to the model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, own, texts in _slices(batch.column(1), batch.column(2)):
                grams, which, text = _grams(texts)
                pair, n = np.unique(text * max(1, len(grams)) + which, return_counts=True)
                strings = grams.view(f"<U{ORDER}").ravel()[pair % max(1, len(grams))]
                row = batch.column(0).take(pa.array(own[pair // max(1, len(grams))]))
                yield pa.record_batch([row, pa.array([lang] * len(n), pa.string()), pa.array(strings.tolist(), pa.string()), pa.array(n)],
                                      ["row", "lang", "gram", "n"])

    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "scored-texts")
    asked = stored(numbered.select("__row", "lang", "text").mapInArrow(run, "row long, lang string, gram string, n long"), "text-grams")
    # Each different n-gram is looked up once: whole, then without its first characters until the model has it.
    open_ = asked.select("lang", "gram").distinct().withColumn("at", F.col("gram")).withColumn("log", F.lit(0.0))
    known = model.select("lang", F.col("gram").alias("at"), F.ln("p").alias("p"))
    rests = model.select("lang", F.col("gram").alias("context"), F.ln("rest").alias("rest"))
    found = None
    for k in range(ORDER, 0, -1):
        tried = open_.join(known, ["lang", "at"], "left")
        done = tried.where("p IS NOT NULL").select("lang", "gram", (F.col("log") + F.col("p")).alias("log"))
        found = done if found is None else found.unionAll(done)
        missed = tried.where("p IS NULL").withColumn("context", F.left("at", F.lit(k - 1))).join(rests, ["lang", "context"], "left")
        open_ = stored(missed.select("lang", "gram", F.right("at", F.lit(k - 1)).alias("at"),
                                     (F.col("log") + F.coalesce("rest", F.lit(0.0))).alias("log")), "open-grams")
    found = found.unionAll(open_.select("lang", "gram", F.col("log") - float(np.log(CHARACTERS))))
    scores = (asked.join(model.select("lang").distinct(), "lang", "left_semi").join(found, ["lang", "gram"]).groupBy(F.col("row").alias("__row"))
              .agg(F.exp(-F.sum(F.col("n") * F.col("log")) / F.sum("n")).alias("perplexity")))
    return numbered.join(scores, "__row", "left").drop("__row")


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with ``perplexity`` under the model of the trusted texts (text, lang) of a row's language.

    It is NULL where a text has fewer than five symbols, or its language no trusted text.  NULL is a language of its own.
    A column of that name is replaced.
    """
    docs = docs.drop("perplexity")
    model = language_model(_counts(trusted))
    return _looked_up(docs, model) if model.count() <= HELD else _joined(docs, model)


def perplexity_limits(scores: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """(lang, perplexity_limit) from the perplexities (lang, perplexity) of trusted texts."""
    return scores.groupBy("lang").agg((F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("perplexity_limit"))


def judged_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``docs`` with ``perplexity``, ``perplexity_limit`` and ``rejected``; columns of these names are replaced.

    The model learns from all documents whose doc_id is in ``trusted_ids``.  A document is rejected if its perplexity is above
    the limit of its language.  One that can't be scored, for want of text or of trusted texts in its language, is kept.
    """
    docs = docs.drop("perplexity_limit", "rejected")
    # The ids grow with the corpus, so they aren't sent to every task, however few they are in a small one.
    ids = trusted_ids.select("doc_id").hint("merge")
    scored = perplexities(docs, docs.select("doc_id", "text", "lang").join(ids, "doc_id", "left_semi"))
    scores = stored(scored.select("doc_id", "lang", "perplexity"), "perplexities")
    limits = perplexity_limits(scores.join(ids, "doc_id", "left_semi"))
    limits = stored(limits.withColumnRenamed("lang", "limit_lang"), "perplexity-limits")
    return (scored.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang")), "left").drop("limit_lang")
            .withColumn("rejected", F.coalesce(F.col("perplexity") > F.col("perplexity_limit"), F.lit(False))))
