"""The language model against counting by hand, and held-out texts that must stay or go."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.llm import quality

TRUSTED = ["the usual words of a text and more of the usual words", "a text of usual length and of usual words", "more 12 words  of\ta text", "the text"]


def by_hand(texts):
    """Probability of a character after a context, by the definition of interpolated modified Kneser-Ney."""
    n = quality.ORDER
    counts = {n: Counter(t[i:i + n] for t in texts for i in range(len(t) - n + 1))}
    for k in range(n - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    off, after = {}, defaultdict(dict)
    for k, grams in counts.items():
        t = [sum(c == i for c in grams.values()) for i in range(5)]
        y = t[1] / max(t[1] + 2 * t[2], 1)
        off[k] = [0] + [min(max(i - (i + 1) * y * t[i + 1] / t[i], 0.01), i - 0.1) if t[i] else 0.5 for i in (1, 2, 3)]
        for g, c in grams.items():
            after[g[:-1]][g[-1], k] = c

    def p(gram):
        if not gram:
            return 1 / quality.CHARACTERS
        k, own = len(gram), {c: x for (c, k), x in after[gram[:-1]].items() if k == len(gram)}
        if not own:
            return p(gram[1:])
        total, c = sum(own.values()), own.get(gram[-1], 0)
        return (c - off[k][min(c, 3)] + sum(off[k][min(x, 3)] for x in own.values()) * p(gram[1:])) / total

    return p


def test_model_equals_counting_by_hand(spark, monkeypatch):
    texts = TRUSTED + ["", "new words, of unusual 7s: é", "abcd", "zzzzz", "the", None]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(90, TRUSTED[0], None), (91, TRUSTED[0], "xx")], "doc_id long, text string, lang string")
    trusted = docs.where(f"doc_id < {len(TRUSTED)}")
    p = by_hand([" ".join(t.replace("12", "00").split(" ")).replace("\t", " ") for t in TRUSTED])
    want = {}
    for i, text in enumerate(texts):
        text = "".join("0" if c.isdigit() else " " if c.isspace() else c for c in text or "")
        logs = [math.log(p(text[k:k + 5])) for k in range(len(text) - 4)]
        want[i] = math.exp(-sum(logs) / len(logs)) if logs else None
    want |= {90: None, 91: None}
    held = {r.doc_id: r.perplexity for r in quality.perplexities(docs, trusted).collect()}
    monkeypatch.setattr(quality, "HELD", 0)
    joined = {r.doc_id: r.perplexity for r in quality.perplexities(docs, trusted).collect()}
    for got in (held, joined):
        assert got == {i: x if x is None else pytest.approx(x, rel=1e-4) for i, x in want.items()}
    # Seen and unseen characters share all of the probability.
    for context in ("", "f a t", "xxxx", "usua"):
        seen = set("".join(TRUSTED).replace("1", "0").replace("2", "0").replace("\t", " "))
        assert sum(p(context[-4:] + c) for c in seen) + (quality.CHARACTERS - len(seen)) * p(context[-4:] + "ሴ") == pytest.approx(1)


def test_repeats_numbers_and_spaces_are_single_signs():
    codes, ends = quality.symbols(["no no  no", "no way 12\n3", "", "a b a bb bb", "bb"])
    signs = codes[codes >= quality.REPEATED]
    assert len(signs) == 3 and len(set(signs.tolist())) == 2
    text = "".join("\x01" if c >= quality.REPEATED else chr(c) for c in codes)
    assert [text[a:b] for a, b in zip([0, *ends], ends)] == ["no\x01\x01", "no way 00 0", "", "a b a bb\x01", "bb"]


def kind_of_junk(text):
    words = text.split()
    if sum(a == b for a, b in zip(words, words[1:])) > len(words) / 2:
        return "one word"
    if sum(c.isupper() for c in text) > len(text) / 2:
        return "capitals"
    return "signs" if any(s in text for s in ("$$$", "&&&", "***", "%%%")) else "tables"


def test_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    trusted = labels.where("quality = 1 AND doc_id % 2 = 0")
    rows = quality.judged_documents(docs, trusted).join(labels, "doc_id").where("doc_id % 2 = 1").select("quality", "text", "rejected").collect()
    parts = defaultdict(list)
    for r in rows:
        parts["good" if r.quality else kind_of_junk(r.text)].append(r.rejected)
    parts = {kind: np.mean(rejected) for kind, rejected in parts.items()}
    assert parts.pop("good") < 0.01 and len(parts) == 4 and min(parts.values()) >= 0.9, parts


def test_odd_rows(spark):
    text = "the usual words of a text and more of the usual words. "
    rows = [(i, text * 3, "en", 1) for i in range(20)] + [(50, "$$% ### !!" * 9, "en", 1), (51, None, "en", 1), (52, "ab", "en", 1), (55, text * 20_000, "en", 1),
                                                          (53, "", None, 1), (54, text, "xx", 1), (None, text, None, 1), (56, "words " * 100_000, "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, rejected int")
    out = quality.judged_documents(docs, docs.where("doc_id < 20")).collect()
    assert sorted(r.doc_id for r in out if r.rejected) == [50, 56] and len(out) == len(rows)
    assert quality.judged_documents(docs.limit(0), docs.limit(0)).collect() == []
    assert not any(r.rejected for r in quality.judged_documents(docs, docs.select(F.col("doc_id")).limit(0)).collect())
