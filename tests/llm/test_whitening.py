"""Whitening against a dense eigensolver, on made-up vectors."""

import numpy as np
import pytest

from moodmill.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, deviation int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], SCHEMA).repartition(5)


def test_main_components(spark):
    draw = np.random.default_rng(4)
    rows = (draw.normal(size=(900, 12)) @ draw.normal(size=(12, 12)) / 5).round(3).tolist()
    odd = [(1000, None), (1001, [None] + [0.0] * 11), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12), (1004, [1.0]), (1005, [])]
    vectors = [*enumerate(rows), (None, rows[0]), (3, rows[3]), *odd]
    found, model = whitening.whiten(frame(spark, vectors), 8)
    kept = vectors[: -len(odd)]
    x = np.floor(1024 * np.float32([v for _, v in kept]).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    variances, directions = variances[::-1][:8], directions[:, ::-1][:, :8]
    assert model.variances == pytest.approx(variances, rel=1e-10) and model.identity_error < 1e-9
    directions *= np.sign((directions * model.directions).sum(axis=0))
    wanted = (x - sums / n) @ directions / np.sqrt(variances)
    deviation = ((n * x - sums) ** 2).sum(axis=1)

    def in_order(rows):
        return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))

    collected = in_order(map(tuple, found.collect()))
    expected = in_order((i, int(d), w) for (i, _), d, w in zip(kept, deviation, wanted.tolist(), strict=True))
    assert [r[:2] for r in collected] == [r[:2] for r in expected]
    assert np.array([r[2] for r in collected]) == pytest.approx(np.array([r[2] for r in expected]), abs=1e-7)


@pytest.mark.parametrize("matrix", [
    np.vstack([np.eye(9), -np.eye(9)]),  # all variances equal
    np.repeat(np.arange(40.0).reshape(20, 2) % 7, 3, axis=1),  # equal columns
    np.ones((5, 3)),  # no variance
    np.random.default_rng(1).normal(size=(50, 30)) * np.logspace(0, -9, 30),
    np.kron(np.eye(2), np.random.default_rng(2).normal(size=(20, 4))),  # two equal halves
])
def test_singular_values_and_vectors(matrix):
    matrix = matrix - matrix.mean(axis=0)
    r = np.linalg.qr(matrix, mode="r")
    variances, directions, trace = whitening.components(r, len(matrix), 8)
    exact = np.linalg.svd(matrix, compute_uv=False)[:8] ** 2 / len(matrix)
    assert variances == pytest.approx(exact[: len(variances)], rel=1e-10) and (exact[len(variances) :] < 1e-12).all()
    assert trace == pytest.approx((matrix**2).sum() / len(matrix))
    covariance = directions.T @ matrix.T @ matrix @ directions / len(matrix)
    assert covariance == pytest.approx(np.diag(variances), abs=1e-10)
    assert directions.T @ directions == pytest.approx(np.eye(len(variances)), abs=1e-10)


def test_rows_without_variance_and_empty_tables(spark):
    found, model = whitening.whiten(frame(spark, [(1, [0.5, 0.25])] * 3))
    assert [tuple(r) for r in found.collect()] == [(1, 0, [])] * 3 and model.n == 3
    found, model = whitening.whiten(frame(spark, [(1, None)]))
    assert found.count() == 0 and model is None
    far = whitening.whiten(frame(spark, [(1, [1e12]), (2, [-1e12])]))[0]
    assert [r.deviation for r in far.collect()] == [None, None]
