"""Highest inner products against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.llm import nearest
from cellar.llm.vectors import Firsts, blocks, whole_vectors


def brute_force(rows, asked, k, scale):
    whole = {i: [int(np.floor(scale * float(np.float64(x)))) for x in v] for i, (_, v) in enumerate(rows)
             if v and None not in v and np.isfinite(v).all()}
    out = []
    for i, q in whole.items():
        if asked(rows[i][0]):
            scored = [(-sum(a * b for a, b in zip(q, v)), rows[j][0]) for j, v in whole.items() if j != i and len(v) == len(q)]
            out += [(rows[i][0], rank, vec_id, -score) for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_scores_equal_all_pairs(spark, monkeypatch):
    # Small shards, leaves and turns, so that few rows go through many of them.
    for name, value in {"QUERIES": 40, "SHARD": 64, "LEAF": 8, "SAMPLE": 50}.items():
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(300, 6)), np.repeat(rng.normal(size=(1, 6)), 150, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, None), (505, []), (510, [None] * 6), (515, [float("nan")] * 6), (520, [float("inf")] * 6), (525, [0.0] * 6),
             (530, [1.0, 2.0]), (535, [0.5, -1.0]), (5, rows[5][1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash")).repartition(5)
    got = nearest.highest_scores(frame, F.col("vec_id") % 5 == 0, k=7)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 5 == 0, 7, 64)


def test_no_rows_and_no_queries(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.highest_scores(frame, F.lit(True)).collect() == []
    alone = spark.createDataFrame([(1, [1.0]), (None, [1.0])], "vec_id long, embedding array<float>")
    assert nearest.highest_scores(alone, F.lit(True)).collect() == []
    assert nearest.highest_scores(alone, F.lit(False)).columns == ["query_id", "rank", "vec_id", "score"]


def test_boxes_hold_their_leaves():
    points = np.random.default_rng(1).integers(-9, 9, (1000, 5)).astype(float)
    parts, low, high = nearest.leaves(points, 30)
    assert sorted(np.concatenate(parts)) == list(range(1000)) and max(map(len, parts)) <= 30
    assert all((points[p].min(0) == a).all() and (points[p].max(0) == b).all() for p, a, b in zip(parts, low, high))


def test_a_good_bound_leaves_most_boxes_alone():
    centres = np.random.default_rng(2).normal(size=(40, 3)) * 100
    points = np.floor(np.repeat(centres, 50, axis=0) + np.random.default_rng(3).normal(size=(2000, 3)))
    offered = []

    class Counted(Firsts):
        def offer(self, group, score, ident):
            offered.append(len(group))
            super().offer(group, score, ident)

    best = Counted(np.array([-np.inf]), 5)
    nearest.visit(points, np.arange(2000), np.arange(2000), points[:1], np.array([0]), best)
    assert best.least[0] == np.sort(points[1:] @ points[0])[-5]
    assert len(offered) < 5


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_blocks_keep_every_row(spark, size):
    frame = spark.createDataFrame([(i, [float(i)] * (1 + i % 2)) for i in range(50)], "vec_id long, embedding array<double>")
    tables = list(blocks(iter(whole_vectors(frame, 1).toArrow().to_batches()), size))
    assert sorted(i for t in tables for i in t["vec_id"].to_pylist()) == list(range(50))
    assert max(map(len, tables)) <= size
