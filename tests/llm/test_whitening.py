"""Whitened vectors against plain double-precision versions on made-up vectors."""

import numpy as np
import pytest

from carebase.llm.whitening import deviations, eigenvectors, whiten


def rotation(size, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q @ (1.5 * np.eye(size) - 0.5 * q.T @ q)
    return q


@pytest.mark.parametrize("values", [
    np.linspace(100, 1, 40), np.r_[np.linspace(100, 1, 30), 50 + np.arange(4) * 1e-12], np.r_[np.linspace(90, 10, 20), np.full(9, 7.0)],
    np.r_[5.0, np.zeros(12)], np.ones(6), np.zeros(3), np.array([2.0])], ids=["apart", "cluster", "equal", "rank 1", "identity", "zero", "one"])
def test_eigenvectors_are_right_to_double_precision(values):
    q = rotation(len(values))
    matrix = (q * values.astype(np.longdouble)) @ q.T
    found, x = eigenvectors((matrix + matrix.T) / 2)
    top = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-15 * top
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 4e-15
    assert np.abs(np.asarray(matrix @ x - x * found, float)).max() <= 1e-15 * top


def test_vectors_are_whitened(spark):
    made = (np.random.default_rng(3).normal(size=(300, 5)) * [9, 5, 3, 1, 0.2] + 4).astype(np.float32)
    rows = [(i, v.tolist(), "x", -1) for i, v in enumerate(made)]
    odd = [None, [], [None] * 5, [float("nan")] * 5, [1.0, 2.0, 3.0, 4.0, float("-inf")], [1.0, 2.0]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, made[0].tolist(), "x", 1), (7, made[7].tolist(), "x", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string, n int")
    found = whiten(table, components=3).collect()
    x = np.floor(64 * np.vstack([made, made[:1], made[7:8]]).astype(float)).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    wanted = centred @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(found) == 3 * n and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    got = {(r.vec_id, r.component): r for r in found}
    assert set(got) == {(i, c) for i in [None, *range(300)] for c in (1, 2, 3)}
    for i in range(300):
        assert got[i, 1].deviation == int(((n * x[i] - x.sum(0)) ** 2).sum())
        assert np.allclose([abs(got[i, c].whitened) for c in (1, 2, 3)], np.abs(wanted[i]), atol=1e-9)
    assert got[0, 2].explained == pytest.approx(values[-2] / values.sum())


def test_fewer_vectors_than_components_and_none(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0, 2.0]), (2, [1.0, 1.0, 2.0])], "vec_id long, embedding array<float>")
    found = {(r.vec_id, r.component): r.whitened for r in whiten(table).collect()}
    assert abs(found[1, 1]) == pytest.approx(1) and found[1, 1] == -found[2, 1] and found[1, 2] is None is found[2, 3]
    assert {r.whitened for r in whiten(table.limit(1)).collect()} == {None}
    assert whiten(table.limit(0)).count() == 0


def test_deviations_stay_exact_beyond_64_bits():
    x = np.array([[1_000_000, 5], [1_000_000 + (1 << 20), 5]])
    n = 1 << 10
    sums = [1_000_000 * n + 3, 5 * n]
    assert deviations(x, n, sums) == [9, ((n << 20) - 3) ** 2]
    assert deviations(x, 1 << 13, [1_000_000 << 13, 5 << 13]) == [0, None]
