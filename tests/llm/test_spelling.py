"""Spelling variants against comparing every pair of words."""

import random
from collections import Counter

import numpy as np
import pytest

from cellar.llm import spelling


def near(a, b):
    """Whether one letter replaced, added or left out makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words, shortest, least, ratio):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= shortest and c >= least}
    form, around = {}, {}
    for w in n:
        around[w] = [v for v in n if near(w, v)]
        best = min(around[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(around[w]), n.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("sharing", [4, 4096])
def test_variants_equal_all_pairs(spark, monkeypatch, sharing):
    rng = random.Random(7)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(3, 9))) for _ in range(250)]
    words = [w for w in stems for _ in range(rng.choice([1, 2, 3, 30]))]
    # Chains of forms, runs of one letter, and words of many letters that share both ends.
    words += ["aaaaaaaa"] * 400 + ["aaaaaaa"] * 40 + ["aaaaaa"] * 4 + ["aaaaabaa"] * 4 + ["x" * 3000] * 30 + ["x" * 2999] * 3 + ["x" * 2999 + "y"] * 2
    words += [f"begin{a}{b}{c}end" for a in "abcdef" for b in "abcdef" for c in "abc" for _ in range(2)] + [None, "", "a", "b", "b"]
    rng.shuffle(words)
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    monkeypatch.setattr(spelling, "SHARING", sharing)
    for shortest, least in ((1, 1), (5, 2)):
        got = spelling.spelling_variants(frame, shortest, least, 10).collect()
        assert sorted(map(tuple, got), key=lambda r: r[0]) == brute_force(words, shortest, least, 10)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "word string"), ratio=1)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ábc déF, x9y"), (2, None), (3, ""), (4, "Ab ab")], "doc_id long, text string")
    assert sorted(map(tuple, spelling.letter_runs(docs).collect())) == [(1, "déf"), (1, "x"), (1, "y"), (1, "Ábc"), (4, "ab"), (4, "ab")]


def test_index_finds_words_beyond_one_block():
    words = sorted({"".join(w) for w in np.random.default_rng(3).choice(list("ab"), (200, 9))} | {"a" * 10, "ab" * 5})
    codes = np.array(words, dtype="<U10").view(np.uint32).reshape(len(words), 10)
    index = spelling.Index(codes, 9)
    blocks = -(-len(words) // 64)
    word, block = np.repeat(np.arange(len(words)), blocks), np.tile(np.arange(blocks), len(words))
    found = {(w, 64 * b + i) for w, b, bits in zip(word, block, index.near(word, block)) for i in range(64) if int(bits) >> i & 1}
    want = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if near(a, b) and min(len(a), len(b)) == 9}
    assert {(w, o) for w, o in found if o < len(words)} == want
