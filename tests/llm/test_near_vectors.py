"""Links and groups of vectors against all pairs."""

import math
import random

import numpy as np

from storefront.llm.near_vectors import near_vectors


def plain(rows, threshold):
    ok = lambda v: v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    links, root = [0] * len(rows), {i: i for i in range(len(rows))}
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows[:i]):
            if la is not None and la == lb and ok(a) and ok(b) and len(a) == len(b):
                x, y = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
                if x @ y / math.sqrt(x @ x) / math.sqrt(y @ y) >= threshold:
                    links[i] += 1
                    links[j] += 1
                    old, new = max(root[i], root[j]), min(root[i], root[j])
                    root = {k: new if r == old else r for k, r in root.items()}
    return {rows[i][0]: (links[i], rows[root[i]][0]) for i in range(len(rows))}


def test_equals_all_pairs(spark):
    rng = random.Random(8)
    vectors = []
    for _ in range(40):
        v = [rng.gauss(0, 1) for _ in range(24)]
        for _ in range(rng.randrange(1, 12)):
            vectors.append(v)
            v = [x + rng.gauss(0, rng.choice([0, 0.05, 0.15])) for x in v]
    rows = [(i, v, rng.choice([0, 0, 1, None])) for i, v in enumerate(vectors)]
    bad = [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.nan] + [1.0] * 23, [math.inf] + [1.0] * 23, vectors[0][:12], [x * 2 for x in vectors[3]]]
    rows += [(len(rows) + i, v, 0) for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df).collect()}
    assert got == plain(rows, 0.98)
    assert all(r.kept == (r.vec_id == r.component_id) for r in near_vectors(df.limit(30)).collect())
    assert near_vectors(df.limit(0)).count() == 0


def test_vectors_of_doubles(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 1e-12], 0), (3, [0.0, 1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted((r.vec_id, r.component_id) for r in near_vectors(df).collect()) == [(1, 1), (2, 1), (3, 3)]
