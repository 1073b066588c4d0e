"""Benchmark passages against a plain search of every window in every text."""

import random
import re

from cellar.llm.contamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = {}
    for d, text in docs:
        w, hit, found = words(text), set(), set()
        for item, t in items:
            v = words(t)
            for s in range(max(1, len(v) - 9)) if v else ():
                part = v[s:s + 10]
                for at in range(len(w) - len(part) + 1):
                    if w[at:at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        found.add(str(item))
        out[d] = (len(w), sorted(hit), sorted(found))
    return out


def test_hits_equal_plain_search(spark):
    rng = random.Random(3)
    some = lambda n: [rng.choice(["the", "of", "and", "été", "x1", "word", "other", "more", "rare", "unit"]) for _ in range(n)]
    passages = [some(25), some(12), some(10), ["only", "three", "words"], ["lone"], [], ["two", "words"]]
    items = [(i + 7, " ".join(p)) for i, p in enumerate(passages)] + [(100, None), (7, " ".join(passages[0])),
                                                                      (200, " ".join(passages[0]).upper() + "!")]
    docs = []
    for i in range(60):
        p = rng.choice(passages)
        a = rng.randrange(len(p) + 1)
        docs.append((i, ", ".join(some(rng.randrange(30)) + p[a:] + some(3) + p[:a + 11] + some(rng.randrange(30)))))
    docs += [(90, None), (91, ""), (92, "lone"), (93, "..."), (94, "Only three - WORDS"), (95, "two " * 3000 + "words")]
    frame = spark.createDataFrame([(d, t, "old") for d, t in docs], "doc_id long, text string, hits string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (200_000, 12):
        rows = benchmark_hits(frame, bench, block=block).collect()
        got = {r.doc_id: (r.word_count, [w for h in r.hits for w in range(h["first"], h["end"])], r["items"]) for r in rows}
        assert got == brute(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.word_count, r.hits, r["items"]) for r in benchmark_hits(docs, none).collect()] == [(2, [], [])]
    assert benchmark_hits(none.withColumnRenamed("item_id", "doc_id"), none).collect() == []
