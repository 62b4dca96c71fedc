"""Nearest neighbours against brute force: recall, exact scores, order and odd vectors."""

import math

import numpy as np

from storefront.llm.nearest import nearest


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(30, 16))
    x = (centres[rng.integers(0, 30, 3000)] + 0.5 * rng.normal(size=(3000, 16))).astype(np.float32)
    x[100:400] = x[100]  # one vector with many copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [1.0] * 5]
    df = spark.createDataFrame(rows + [(5000 + 50 * i, v) for i, v in enumerate(bad)] + [(None, rows[0][1])], "vec_id long, embedding array<float>").repartition(4)
    got = {}
    for r in nearest(df, "vec_id % 50 = 0").collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 3000, 50)) and all(sorted(v) == [1, 2, 3, 4, 5] for v in got.values())
    unit = x.astype(float) / np.sqrt((x.astype(float) ** 2).sum(1))[:, None]
    hits = 0
    for q, near in got.items():
        scores = unit @ unit[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores.round(12))) if i != q][:5]
        ids = [near[r][0] for r in range(1, 6)]
        hits += len(set(ids) & set(order.copy()))
        assert all(abs(near[r][1] - scores[near[r][0]]) < 1e-12 for r in near)
        assert [(-near[r][1], near[r][0]) for r in range(1, 6)] == sorted((-near[r][1], near[r][0]) for r in range(1, 6))
    assert hits >= 0.9 * 5 * len(got)
    assert [got[150][r][0] for r in range(1, 6)] == [100, 101, 102, 103, 104]


def test_few_rows(spark):
    for kind in ("float", "double"):
        df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], f"vec_id long, embedding array<{kind}>")
        assert [(r.rank, r.vec_id) for r in nearest(df, "vec_id = 0").orderBy("rank").collect()] == [(1, 1), (2, 2)]
        assert nearest(df.limit(0), "true").count() == 0


def test_each_length_is_searched(spark):
    rng = np.random.default_rng(3)
    x = {i: rng.normal(size=8 if i % 3 else 12).astype(np.float32) for i in range(300)}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in x.items()], "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(df, "vec_id % 10 = 0", k=3, recall=1.0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 300, 10))
    cosine = lambda a, b: float(a.astype(float) @ b / np.linalg.norm(a.astype(float)) / np.linalg.norm(b.astype(float)))
    hits = 0
    for q, near in got.items():
        others = [i for i in x if i != q and len(x[i]) == len(x[q])]
        assert len(near) == 3 and set(near) <= set(others)
        hits += len(set(near) & set(sorted(others, key=lambda i: -cosine(x[q], x[i]))[:3]))
    assert hits >= 0.9 * 3 * len(got)
