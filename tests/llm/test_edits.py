"""Counts after edits against encoding the edited text."""

import os
import random

from cellar.llm.bpe import Tokenizer
from cellar.llm.edits import CountedText, edited_token_counts, personal_data


def test_counts_equal_full_encoding():
    tokenizer = Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(6)
    for _ in range(150):
        text = "".join(rng.choices(["word", " ", " a", "\n", "  ", "é", "12", "'s", ". "], k=rng.randrange(1500)))
        places = sorted(rng.sample(range(len(text) + 1), min(len(text) // 2 * 2, 2 * rng.randrange(6))))
        edits = [(a, b, rng.choice(["", " ", "new", " new ", "\n\n"])) for a, b in zip(places[::2], places[1::2])]
        counted = CountedText(text, tokenizer)
        assert counted.tokens == len(tokenizer.encode(text))
        counted.replace(edits)
        for a, b, new in reversed(edits):
            text = text[:a] + new + text[b:]
        assert "".join(counted.segments) == text and counted.tokens == len(tokenizer.encode(text))


def test_documents(spark):
    text = "Some words that stay as they are. " * 200 + "mail a.b@c.example or 10.0.0.1 now"  # a made-up address
    rows = edited_token_counts(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    assert rows[0].n_edits == 2 == len(personal_data(text)) and rows[0].n_chars_encoded < 800
    assert [tuple(r) for r in rows[1:]] == [(2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]


def test_odd_documents(spark):
    text = "words and words. " * 60_000
    rows = [(1, text, 9), (1, "a b", 9), (1, "a b", 9), (None, "a b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    out = edited_token_counts(docs).collect()
    assert len(out) == 4 and [r.n_tokens for r in out[1:]] == [2, 2, 2] and out[0].n_tokens == out[0].n_tokens_before > 180_000
    assert edited_token_counts(docs.limit(0)).collect() == []
