"""Hard negatives against ranking every pair."""

import numpy as np
from pyspark.sql import functions as F

from cellar.llm import negatives


def brute_force(rows, every, positives=5, k=10, scale=256):
    usable = [(i, [int(np.floor(scale * x)) for x in v], label) for i, v, label in rows
              if v and label is not None and None not in v and np.isfinite(v).all()]
    out = []
    for n, (a, q, own) in enumerate(usable):
        if a % every:
            continue
        scored = [(-sum(x * y for x, y in zip(q, v)), i, label) for m, (i, v, label) in enumerate(usable) if m != n and len(v) == len(q)]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == own][:positives]:
            window = [s for s in scored if s[2] != own and 30 * -p <= 100 * -s[0] <= 90 * -p][:k]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(window, 1)]
    return sorted(out)


def test_negatives_equal_all_pairs(spark, monkeypatch):
    # Small blocks, strips and turns, so that few rows go through many of them.
    for name, value in {"ANCHORS": 30, "BLOCK": 50, "STRIP": 3}.items():
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(8)
    vectors = np.concatenate([rng.normal(size=(300, 8)), np.repeat(rng.normal(size=(1, 8)), 150, axis=0)])
    vectors[300:] += rng.normal(size=(150, 8)) * (np.arange(150) % 3 == 0)[:, None] * 0.1
    rows = [(i, v.tolist(), i % 4) for i, v in enumerate(vectors)]
    rows += [(500, None, 1), (505, [], 1), (510, [None] * 8, 1), (515, [float("nan")] * 8, 1), (520, [0.0] * 8, 1), (525, rows[0][1], None),
             (530, [1.0, 2.0], 0), (535, [0.5, 1.0], 1), (536, [0.9, 2.0], 0), (5, rows[5][1], 1), (540, [0.01] * 8, 9)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("window", F.lit("clash"))
    got = negatives.hard_negatives(frame.repartition(4), F.col("vec_id") % 5 == 0)
    want = brute_force(rows, 5)
    assert sorted(map(tuple, got.collect())) == want and len({w[1] for w in want}) > 50


def test_no_rows_and_no_anchors(spark):
    columns = "vec_id long, embedding array<float>, label int"
    assert negatives.hard_negatives(spark.createDataFrame([], columns), F.lit(True)).collect() == []
    alone = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], None)], columns)
    assert negatives.hard_negatives(alone, F.lit(True)).collect() == []
    assert len(negatives.hard_negatives(alone, F.lit(False)).columns) == 6


def test_join_equals_scoring_every_pair():
    rng = np.random.default_rng(9)
    points = np.floor(rng.normal(size=(400, 40)) * np.geomspace(100, 1, 40) * rng.uniform(0.01, 1, (400, 1)))
    anchors = points[:50]
    for least in (-np.inf, 0.0, 5_000.0, 1e9):
        scores = points @ anchors.T
        point, anchor, score = negatives.pairs_above(anchors, points, np.full(50, least))
        want = np.nonzero(scores >= least)
        assert sorted(zip(point, anchor)) == sorted(zip(*want)) and (score == scores[point, anchor]).all()
