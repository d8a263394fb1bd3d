"""Spectrum slicing equals a full eigenvalue decomposition; whitened vectors are uncorrelated."""

import numpy as np
import pytest

from surveyframe.llm.whitening import Spectrum, whiten


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [7, 7, 7, 1, 0, 0], [1e6, 1e6 - 1e-3, 3, 3 - 1e-9, 1e-8, 0, 0, 0], [0, 0, 0], [2], list(range(40, 0, -1)), [1, -1, -5, 3]])
def test_spectrum(values):
    rng = np.random.default_rng(len(values))
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    for matrix in (turn @ np.diag(np.array(values, float)) @ turn.T, np.diag(np.array(values, float))):
        matrix = (matrix + matrix.T) / 2
        spectrum = Spectrum(matrix)
        size = max(np.abs(values))
        for shift in rng.uniform(-size, size, 9):
            assert spectrum.above(shift) == (np.linalg.eigvalsh(matrix) > shift).sum()
        got, vectors = spectrum.leading(len(values))
        assert np.allclose(got, sorted(values, reverse=True), atol=1e-12 * size)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
        assert np.allclose(matrix @ vectors, vectors * got, atol=1e-10 * size)


def test_whiten(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 6))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(base)] + [(7, base[7].tolist(), 1), (None, base[8].tolist(), 1), (400, [1.5], 1), (401, [], 1)]
    bad = [(500, None, 1), (501, [1.0, None], 1), (502, [float("nan")] * 6, 1), (503, [float("inf")] * 6, 1)]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, n int").repartition(4)
    got = whiten(frame, 4).toPandas()
    x = np.floor(64 * np.array([np.pad(v, (0, 6 - len(v))) for _, v, _ in rows])).astype(int) + 1_000_000
    n = len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for component in range(1, 5):
        mine = got[got.component == component].sort_values("vec_id", kind="stable")
        assert np.allclose(mine.explained, values[-component] / values.sum())
        want = (x - x.mean(axis=0)) @ vectors[:, -component] / np.sqrt(values[-component])
        ids = [i for i, _, _ in rows]
        by_id = dict(zip(ids, want))
        known = mine[mine.vec_id.notna()]
        expected = np.array([by_id[int(i)] for i in known.vec_id])
        assert np.allclose(known.whitened, expected) or np.allclose(known.whitened, -expected)
    deviation = {i: int(d) for i, d in zip((r[0] for r in rows), ((n * x - x.sum(axis=0)) ** 2).sum(axis=1))}
    assert all(deviation[int(i)] == d for i, d in zip(got.vec_id, got.deviation) if i == i)


def test_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])], [(1, None)]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0
    huge = whiten(spark.createDataFrame([(1, [1e30, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 5.0])], schema)).collect()
    assert {r.vec_id: r.deviation for r in huge}[1] is None
