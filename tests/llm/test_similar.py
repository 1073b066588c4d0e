"""The similarity join against all pairs of sets."""

import random

from cellar.llm.similar import similar_documents


def brute(docs, words=5, percent=80):
    def shingles(text):
        w = [x.lower() for x in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if x]
        return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()

    sets = [shingles(t) for _, t in docs]
    label = [d for d, _ in docs]
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and len(x & y) * 100 >= percent * len(x | y) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {d: (len(s), c) for (d, _), s, c in zip(docs, sets, label)}


def made_up_documents():
    """Invented words: a long text with copies, slightly changed copies, chains of changes and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base = [word() for _ in range(150)]
    docs = [" ".join(base)] * 3
    for k in range(25):
        text = list(base)
        for _ in range(k % 6):
            text[rng.randrange(len(text))] = word()
        docs.append(" ".join(text))
    chain = list(base[::-1])
    for _ in range(8):
        docs.append("\n".join(chain))
        chain[rng.randrange(len(chain))] = word()
        chain[rng.randrange(len(chain))] = word()
    passage = " ".join(word() for _ in range(60))
    docs += [passage + " " + " ".join(word() for _ in range(rng.randrange(5, 90))) for _ in range(25)]
    docs += ["a b c", "A  b\tC", "a b", "", None, " \n", "one two three four five", " ".join(map(str, range(60_000))),
             " ".join(map(str, range(50_000))), "É b c", "é b c"]
    return list(enumerate(docs))


def test_components_equal_all_pairs(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, component_id int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame).collect()}
    want = brute(docs)
    want[len(docs) - 2] = (1, len(docs) - 2)  # only A-Z are lowered, so the two last texts differ
    want[len(docs) - 1] = (1, len(docs) - 1)
    assert got == want


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
