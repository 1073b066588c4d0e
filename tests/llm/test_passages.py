"""Passage removal against a plain search of all strings."""

import random
from collections import Counter

from cellar.llm.passages import without_repeated_passages


def brute(texts, length):
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), spans


def test_removal_equals_plain_search(spark):
    rng = random.Random(8)
    some = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [some(n) for n in (30, 39, 40, 41, 60, 200)]
    texts = [some(rng.randrange(80)) + rng.choice(passages)[rng.randrange(5):] + some(rng.randrange(60)) + rng.choice(passages)
             for _ in range(60)]
    texts += ["", None, "a" * 500, "ab" * 150, texts[0], texts[0], some(39)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0)], "doc_id long, text string, kept int")
    rows = without_repeated_passages(docs.repartition(3), 40).collect()
    got = sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows)
    every = [(t or "").encode() for t in [*texts, texts[0]]]
    assert got == sorted((i, *r) for i, r in zip([*range(len(texts)), 0], brute(every, 40)))


def test_no_documents(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_strings_of_the_usual_length(spark):
    rng = random.Random(9)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passages = [some(n) for n in (399, 400, 401, 900)]
    # A digit on either side of a passage ends what its texts share.
    texts = [f"{some(rng.randrange(500))}{i}{p}{i}{some(rng.randrange(500))}" for p in passages for i in range(4)] + [some(2_000) for _ in range(4)]
    rows = without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows)
    assert got == [(i, *r) for i, r in enumerate(brute([t.encode() for t in texts], 400))]
    assert [r[3] > 0 for r in got] == [False] * 4 + [True] * 12 + [False] * 4
