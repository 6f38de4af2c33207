"""Whitening against a dense eigendecomposition and exact sums."""

import os

import numpy as np
import pytest

from billprep.llm.whitening import leading_components, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, id string"


def _matrix_with(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return q * np.array(values) @ q.T


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 1.0], [3.0, 2.0, 1.0], [1.0] * 6, [5.0, 5.0, 5.0, 1.0], [1e6, 1.0, 1e-6, 0.0, 0.0],
    list(np.geomspace(1, 1e-12, 40)), list(np.linspace(1, 2, 64))])
def test_components_match_a_dense_solver(values):
    a = _matrix_with(values)
    e, v = leading_components(a, 4)
    expected = np.linalg.eigvalsh(a)[::-1][:4]
    assert np.allclose(e, expected, atol=1e-13 * max(values))
    assert np.allclose(v.T @ v, np.eye(len(e)), atol=1e-13)
    assert np.abs(a @ v - v * e).max() < 1e-12 * max(values)


def _expected(vectors):
    """All result columns but the identity error, computed at once and in plain integers."""
    x = {k: [int(np.floor(np.float64(np.float32(c)) * 256)) for c in v] for k, v in vectors.items()}
    fit = np.array(sorted(set(map(tuple, x.values()))))
    n, s = len(fit), fit.sum(axis=0)
    y = fit - s / n
    e, v = np.linalg.eigh(y.T @ y / n)
    return {k: (n, sum((n * a - int(b)) ** 2 for a, b in zip(row, s)),
                (np.array(row) - s / n) @ v[:, ::-1][:, :4] / np.sqrt(e[::-1][:4]), e[::-1][:4] / e.sum())
            for k, row in x.items()}


def _check(found, vectors):
    expected = _expected(vectors)
    assert {r.vec_id for r in found} == expected.keys() and len(found) == 4 * len(expected)
    first = min(expected)
    signs = {r.component: np.sign(r.whitened * expected[first][2][r.component - 1]) for r in found if r.vec_id == first}
    for r in found:
        n, deviation, white, explained = expected[r.vec_id]
        k = r.component - 1
        assert (r.n, int(r.deviation)) == (n, deviation) and r.identity_error < 1e-9
        assert abs(r.whitened - signs[r.component] * white[k]) < 1e-8 and abs(r.explained - explained[k]) < 1e-10


def test_odd_vectors(spark):
    draw = np.random.default_rng(1)
    good = {i: draw.normal(size=6).tolist() for i in range(40)} | {50: [0.0] * 6, 51: [-0.0] * 6, 52: [0.001] * 6}
    good[60] = good[3]  # a copy does not weigh
    bad = [(70, None), (71, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (72, [float("nan")] * 6), (73, [float("inf")] * 6)]
    rows = [(k, v, "x") for k, v in [*good.items(), *bad]]
    _check(whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect(), good)


def test_whole_table(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet"))
    vectors = {r.vec_id: r.embedding for r in table.collect() if r.embedding is not None and None not in r.embedding
               and np.isfinite(r.embedding).all()}
    _check(whiten_embeddings(table).collect(), vectors)


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [], "x")], [(1, [0.5, 0.5], "x"), (2, [0.5, 0.5], "x")]])
def test_nothing_to_scale(spark, rows):
    found = whiten_embeddings(spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 0 and found.columns[:3] == ["vec_id", "component", "n"]
