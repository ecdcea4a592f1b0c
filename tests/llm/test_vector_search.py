import math

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import vector_search as vs


def brute(vectors, k=5):
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    return sorted(out)


def test_same_as_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vs, "BLOCK", 16)
    monkeypatch.setattr(vs, "QUERIES", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = [(i, (centres[i // 60 % 6] + rng.normal(size=8) / 9).tolist()) for i in range(600)]
    vectors += [(600, None), (610, [1.0, None]), (620, [math.nan]), (630, [math.inf]), (640, []), (650, [1.0]),
                (660, [0.0] * 8), (661, [0.5] * 9), (662, vectors[1][1])]
    docs = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<float>, rank int")
    got = sorted(tuple(r) for r in vs.nearest(docs.repartition(3), F.col("vec_id") % 10 == 0).collect())
    assert got == brute(vectors)
    assert vs.nearest(docs.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_blocks_out_of_reach_are_skipped():
    rng = np.random.default_rng(4)
    near = np.repeat(np.eye(10) * 1000, vs.BLOCK, axis=0) + rng.integers(0, 9, (10 * vs.BLOCK, 10))
    near = near[rng.permutation(len(near))]
    best = vs.Best(np.array([-1]), np.eye(10)[:1] * 100, 5)
    assert best.search(np.arange(len(near)), near) <= 2


def test_products_are_exact_beyond_doubles():
    big = np.array([[2.0 ** 40, 1.0]])
    assert vs.products(big, np.array([[2.0 ** 20, 1.0], [2.0 ** 40, 0.0]])).tolist() == [[2 ** 60 + 1, 2 ** 63 - 1]]
