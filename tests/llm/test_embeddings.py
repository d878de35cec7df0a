"""Whitening and near-duplicate vectors against plain numpy, with odd rows."""

import random

import numpy as np
import pytest

from flowmetrics.llm import near_vectors as near
from flowmetrics.llm import whitening
from flowmetrics.llm.bidiagonal import right_vectors

SCHEMA = "vec_id long, embedding array<float>, component int, links string"
ODD = [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [float("-inf")] * 6), (905, [0.0] * 6)]


def stored(spark, folder, rows):
    spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.mark.parametrize("matrix", [
    np.triu(np.random.default_rng(0).normal(size=(40, 40))),
    np.triu(np.random.default_rng(1).normal(size=(30, 30))) * 10.0 ** -np.arange(30)[:, None],
    np.diag([3.0, 3, 3, 1, 1]), np.zeros((4, 4)), np.ones((6, 6)), np.array([[-2.0]]),
    np.diag(np.abs(np.arange(21) - 10.0)) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1),
])
def test_singular_values_and_vectors(matrix):
    values, v = right_vectors(matrix, 5)
    want = np.linalg.svd(matrix)[1] ** 2
    size = max(want[0], 1)
    assert np.allclose(values, want, rtol=1e-9, atol=1e-14 * size)
    assert np.allclose(v.T @ v, np.eye(v.shape[1]), atol=1e-9)
    assert np.allclose(matrix.T @ matrix @ v, v * values[: v.shape[1]], atol=1e-9 * size)


def test_small_values_keep_their_digits():
    graded = np.diag(10.0 ** -np.arange(9)) + np.diag(10.0 ** -np.arange(8) / 2, 1)
    inverse = np.linalg.svd(np.linalg.inv(graded))[1][0]
    assert right_vectors(graded, 1)[0][-1] * inverse**2 == pytest.approx(1, rel=1e-9)


def whole(rows):
    return [(i, np.floor(256 * np.array(v, np.float32).astype(float))) for i, v in rows]


@pytest.mark.parametrize("fan_in", [2, 64])
def test_whitened_components(spark, tmp_path, monkeypatch, fan_in):
    monkeypatch.setattr(whitening, "FAN_IN", fan_in)
    rng = np.random.default_rng(3)
    good = [(i, (rng.normal(size=6) * [5, 3, 2, 1, 0.5, 0.1] + 40).tolist()) for i in range(300)]
    good += [(1000 + i, good[0][1]) for i in range(200)] + [(7, good[1][1]), (905, [0.0] * 6)]
    got = whitening.embedding_components(spark, stored(spark, tmp_path, good + ODD[:5])).collect()
    assert len(got) == 4 * len(good)

    x = np.array([v for _, v in whole(good)])
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    for c in range(4):
        own = [r for r in got if r.component == c + 1]
        assert {r.n for r in own} == {n}
        assert np.allclose([r.explained for r in own], values[::-1][c] / values.sum())
        assert np.allclose(sorted(abs(r.whitened) for r in own), sorted(abs(want[:, c])), atol=1e-9)
    assert sorted(r.deviation for r in got if r.component == 1) == sorted(int(d) for d in ((n * x - sums) ** 2).sum(axis=1))
    assert got[0].identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    rows = spark.createDataFrame([(1, [5, 5]), (None, [5, 5]), (2, [5, 5, 5]), (3, None)], "vec_id long, vector array<long>")
    got = whitening.whiten(rows.filter("vec_id IS NULL OR vec_id = 1")).collect()
    assert [(r.vec_id, r.component, r.n, int(r.deviation), r.whitened, r.explained) for r in got] == [
        (i, c, 1, 0, None, 0.0) for i in (1, None) for c in (1, 2)
    ]
    assert {r.vec_id for r in whitening.whiten(rows).collect()} == {2}
    assert whitening.whiten(rows.filter("vec_id = 3")).count() == 0


def test_sums_beyond_64_bits_are_exact(spark):
    big = 2**62 + 1
    rows = spark.createDataFrame([(i, [big + i, 0]) for i in range(4)], "vec_id long, vector array<long>")
    assert list(whitening.fit(rows.select("vector"), 1).sums) == [4 * big + 6, 0]


def brute_force(rows, cosine=0.95):
    """Links and component of each vec_id, by comparing all pairs."""
    ids = [i for i, _ in rows]
    x = np.array([np.array(v, np.float32).astype(float) for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= cosine
    label = np.array(ids)
    for _ in ids:
        label = np.where(linked, label, max(ids)).min(axis=1)
    return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), label)}


@pytest.mark.parametrize("slot", [8, 1024])
def test_near_vectors_equal_brute_force(spark, tmp_path, monkeypatch, slot):
    monkeypatch.setattr(near, "SLOT", slot)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = [(i, rng.normal(size=16).tolist()) for i in range(1, 200)]
    rows += [(1000 + i, (centres[i % 12] + 0.05 * rng.normal(size=16)).tolist()) for i in range(240)]
    rows += [(2000 + i, [x * (i + 1) for x in rows[3][1]]) for i in range(30)] + [(3000 + i, rows[5][1]) for i in range(40)]
    random.Random(1).shuffle(rows)
    want = brute_force(rows) | {i: (0, i) for i, _ in ODD}
    want |= {906: (0, 906)}
    got = near.embedding_components(spark, stored(spark, tmp_path, rows + ODD + [(906, [1.0, 2.0])])).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(want)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_most_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(8)
    a = rng.normal(size=(1500, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = 0.951 * a + np.sqrt(1 - 0.951**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([a, b]))]
    found = near.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).filter("n_links > 0").count()
    assert found >= 0.97 * len(rows)


def test_near_vectors_without_ids_or_rows(spark):
    schema = "vec_id long, embedding array<double>"
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.0]), (4, [0.0, 1.0]), (4, [0.0, 1e300]), (None, None), (5, [1e-300, 0.0])]
    got = near.near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, [
        (None, 2, 5, False), (None, 2, 5, False), (5, 2, 5, True), (4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True),
    ]))
    assert near.near_vectors(spark.createDataFrame([], schema)).count() == 0
