import math
from fractions import Fraction

import numpy as np
import pytest

from marquee.llm import whitening as wh


def test_rank_one_updates_keep_the_eigendecomposition():
    rng = np.random.default_rng(1)
    rows = np.vstack([rng.normal(size=(60, 12)) * np.linspace(0.001, 50, 12), np.eye(12)[:3], np.eye(12)[:3], np.zeros((2, 12))])
    rows[10] = rows[9]
    values, axes = np.zeros(12), np.eye(12)
    for k, row in enumerate(rows, 1):
        values, axes = wh.add_rank_one(values, axes, row)
        assert np.abs(axes.T @ axes - np.eye(12)).max() < 1e-12
        scatter = rows[:k].T @ rows[:k]
        assert np.abs(axes * values @ axes.T - scatter).max() <= 1e-12 * np.abs(scatter).max()


def test_spectra_of_parts_join_to_that_of_the_whole():
    x = np.random.default_rng(2).integers(-500, 500, (300, 6)) + 10 ** 6
    parts = [wh.Spectrum.empty(6).add(p) for p in (x[:1], x[1:200], x[200:])]
    got = parts[2].join(parts[0]).join(parts[1])
    want = np.cov(x.T.astype(float), bias=True) * 300
    assert got.n == 300 and (got.sums == x.sum(axis=0)).all()
    assert np.abs(got.axes * got.values @ got.axes.T - want).max() < 1e-10 * want.max()


def exact_covariance(x):
    """Covariance in fractions, so that nothing is rounded before the end."""
    n, columns = len(x), list(zip(*x))
    mean = [Fraction(sum(c), n) for c in columns]
    return np.array([[float(sum((a - p) * (b - q) for a, b in zip(c, d)) / n) for d, q in zip(columns, mean)]
                     for c, p in zip(columns, mean)])


def test_same_as_the_exact_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(150, 5)) * [9, 5, 3, 2, 1] + [0, 50, -7, 0, 3])]
    vectors += [(150, vectors[0][1]), (0, vectors[0][1]), (None, vectors[3][1])]
    odd = [(200, None), (201, [None] * 5), (202, [1.0, math.nan, 0.0, 0.0, 0.0]), (203, [math.inf] * 5)]
    docs = spark.createDataFrame([(*v, 1, 2.0) for v in vectors + odd], "vec_id long, embedding array<float>, n int, whitened double")
    got = wh.whiten(docs.repartition(4), 4).collect()
    whole = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for _, v in vectors]
    covariance = exact_covariance(whole)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    n, sums = len(whole), [sum(c) for c in zip(*whole)]
    assert len(got) == 4 * n and {r.n for r in got} == {n} and {r.component for r in got} == {1, 2, 3, 4}
    want = {}
    for (vec_id, _), x in zip(vectors, whole):
        away = np.array([float(Fraction(n * c - s, n)) for c, s in zip(x, sums)])
        want[vec_id] = sum((n * c - s) ** 2 for c, s in zip(x, sums)), away @ axes / np.sqrt(values)
    signs = {r.component: np.sign(r.whitened * want[1][1][r.component - 1]) for r in got if r.vec_id == 1}
    for r in got:
        k = r.component - 1
        assert r.deviation == want[r.vec_id][0]
        assert r.whitened == pytest.approx(signs[k + 1] * want[r.vec_id][1][k], abs=1e-9)
        assert r.explained == pytest.approx(values[k] / np.trace(covariance), rel=1e-10)
        assert r.identity_error < 1e-10


def test_without_variance_there_is_nothing_to_scale(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert wh.whiten(docs).collect() == [] and wh.whiten(docs.limit(0)).collect() == []
    line = spark.createDataFrame([*rows, (3, [2.0, 2.0]), (4, [2.0])], "vec_id long, embedding array<float>").where("vec_id < 4")
    got = wh.whiten(line).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(1, 1), (2, 1), (3, 1)] and got[0].explained == 1


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[2 ** 31, 0], [0, 0]])
    assert wh.deviations(x, 2, x.sum(axis=0)) == [2 ** 62, 2 ** 62]
    assert wh.deviations(np.array([[2 ** 31, 0], [0, 0], [5, 5]]), 3, np.array([2 ** 31 + 5, 5]))[0] is None
