"""Vector links against all pairs."""

import numpy as np

from cellar.llm import embeddings


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([centres, centres[:30] + rng.normal(size=(30, 16)) * 0.03,
                              centres[0] + rng.normal(size=(700, 16)) * 0.03])
    rows = [(i, [float(x) for x in v], i % 2 if i < 90 else 0) for i, v in enumerate(vectors)]
    nan, zero = [float("nan")] * 16, [0.0] * 16
    rows += [(900, None, 1), (901, nan, 1), (902, zero, 1), (903, rows[0][1], None), (904, [None] * 16, 1), (905, [], 1), (906, [1.0], 0),
             (907, [x * 1e30 for x in rows[1][1]], 1), (1, rows[1][1], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    near = np.zeros((len(rows), len(rows)), bool)
    for i, (_, v, a) in enumerate(rows):
        for j, (_, w, b) in enumerate(rows):
            if i != j and a is not None and a == b and v and w and len(v) == len(w) and None not in v + w and any(v) and any(w):
                near[i, j] = np.dot(v, w) >= 0.98 * np.linalg.norm(v) * np.linalg.norm(w)
    label = [r[0] for r in rows]
    for _ in range(9):
        label = [min([label[i], *(label[j] for j in np.flatnonzero(near[i]))]) for i in range(len(rows))]
    want = sorted((r[0], int(n), c, r[0] == c) for r, n, c in zip(rows, near.sum(1), label))
    got = sorted(tuple(r) for r in embeddings.linked_vectors(frame).collect())
    assert got == want


def test_no_vectors(spark):
    assert embeddings.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_lone_pairs_among_many(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(40_000, 64))
    vectors[-400:] = vectors[:400] + rng.normal(size=(400, 64)) * 0.17
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = np.flatnonzero(np.einsum("ij,ij->i", unit[:400], unit[-400:]) >= 0.98)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id for r in embeddings.linked_vectors(frame).where("n_links > 0").collect()}
    assert len(want) > 300 and len(found & set(want.tolist())) >= 0.99 * len(want)


def test_audit_sees_small_groups(spark):
    rng = np.random.default_rng(6)
    lone = rng.normal(size=(100, 16))
    vectors = np.concatenate([np.repeat(rng.normal(size=(1, 16)), 600, axis=0), lone, lone])
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "row long, embedding array<double>, label int")
    units = embeddings._units(frame)
    large_only = spark.range(600).selectExpr("id AS row", "599L AS n_links")
    assert embeddings.audit(units, large_only) == (0.0, 1.0, True)
    # One pair among many, which the first few audited vectors are unlikely to hold.
    rare = units.where("row BETWEEN 600 AND 699 OR row = 799")
    assert embeddings.audit(rare, large_only.limit(0), audited=2) == (0.0, 1.0, True)
