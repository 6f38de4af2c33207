"""Whitening of embeddings along their principal components, found by spectral divide and conquer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.llm.common import scratch

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by the QR-based dynamically weighted Halley iteration.

    It has the eigenvectors of ``a``, with eigenvalue 1 where ``a`` has a
    positive one and -1 where it has a negative one.
    """
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS
    while abs(low - 1) > 4 * EPS:
        s = low * low
        d = (4 * (1 - s) / s**2) ** (1 / 3)
        r = np.sqrt(1 + d)
        wa = r + np.sqrt(8 - 4 * d + 8 * (2 - s) / (s * r)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack((np.sqrt(wc) * x, np.eye(n))))[0]
        x = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (wa + wb * s) / (1 + wc * s))
    return x


def split_spectrum(a: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces of larger and of smaller eigenvalues.

    The shift is the mean eigenvalue, which always has others on both sides; it
    moves a little where it meets an eigenvalue.  Returns None if all
    eigenvalues agree within ``floor``.
    """
    n = len(a)
    mean = np.trace(a) / n
    deviation = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if deviation <= floor:
        return None
    draw = np.random.default_rng(n)
    for attempt in range(100):
        shift = mean + deviation * draw.uniform(-1, 1) * attempt / 100
        u = polar_factor(a - shift * np.eye(n))
        k = round((n + np.trace(u)) / 2)
        if 0 < k < n and np.linalg.norm(u @ u - np.eye(n)) < 1e-10 * n:
            bases = []
            for projector, size in (((np.eye(n) + u) / 2, k), ((np.eye(n) - u) / 2, n - k)):
                q = np.linalg.qr(projector @ draw.standard_normal((n, size)))[0]
                bases.append(np.linalg.qr(projector @ q)[0])
            return bases[0], bases[1]
    raise ArithmeticError("no shift separates the eigenvalues")


def leading_components(a: np.ndarray, count: int, floor: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Splits invariant subspaces until one component is left, and leaves out those
    that hold none of the largest.
    """
    floor = 4 * EPS * np.linalg.norm(a) if floor is None else floor
    bases = split_spectrum(a, floor) if len(a) > 1 else None
    if bases is None:
        return np.diag(a)[:count], np.eye(len(a))[:, :count]
    values, vectors = np.empty(0), np.empty((len(a), 0))
    for basis in bases:
        if len(values) < count:
            part = basis.T @ a @ basis
            e, v = leading_components((part + part.T) / 2, count - len(values), floor)
            values, vectors = np.append(values, e), np.hstack((vectors, basis @ v))
    return values, vectors


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter lists end in zeros."""
    n = column.value_lengths().to_numpy()
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < n[:, None]] = column.flatten().to_numpy()
    return out


def _cells(name: str, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(values.size)), pa.array(values.ravel())], ["at", name])


def _sums(fit: DataFrame, size: int) -> list[int]:
    """Exact sums of every dimension."""
    def run(batches):
        for b in batches:
            yield _cells("total", _matrix(b.column(0), size).sum(axis=0))

    rows = fit.select("x").mapInArrow(run, "at long, total long").groupBy("at").agg(
        F.sum(F.col("total").cast("decimal(38,0)"))).collect()
    return [int(total) for _, total in sorted(rows)]


def _covariance(fit: DataFrame, centre: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """Covariance of ``(x - centre) @ basis``: tasks add up products of centred rows, Spark adds up the tasks."""
    size, k = basis.shape

    def run(batches):
        products = np.zeros((k + 1, k + 1))
        for b in batches:
            y = np.column_stack(((_matrix(b.column(0), size) - centre) @ basis, np.ones(b.num_rows)))
            products += y.T @ y
        yield _cells("product", products)

    rows = fit.select("x").mapInArrow(run, "at long, product double").groupBy("at").agg(F.sum("product")).collect()
    products = np.array([v for _, v in sorted(rows)]).reshape(k + 1, k + 1)
    rest = products[k, :k] / n  # what rounding left of the mean
    return products[:k, :k] / n - np.outer(rest, rest)


def whiten_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      components: int = 4, scale: int = 256) -> DataFrame:
    """Project vectors on their first principal components, each scaled to variance 1.

    Vectors are first rounded down to multiples of ``1 / scale``; mean and
    covariance count each distinct rounded vector once, so copies do not weigh.
    Returns one row per vector and component, numbered from 1 by falling
    variance: ``n`` distinct vectors, ``deviation`` (the vector's squared distance
    from the mean, times ``n`` squared and ``scale`` squared, exact),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the
    identity).

    Null vectors and those with null or non-finite entries are left out.  A vector
    shorter than others counts as if zeros followed.  Components without variance
    cannot be scaled and give no rows, so equal vectors alone give none.  Rows
    that repeat an id, and rows without one, are treated like any other; other
    columns are not read.  Only sums and the covariance, whose size the dimensions
    set, reach the driver.
    """
    keep = scratch(vectors.sparkSession, "whitening")
    v = F.col("v")
    finite = v.isNotNull() & ~F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = keep(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
                .where(finite).select("id", F.transform(v, lambda c: F.floor(c * scale)).alias("x")), "rows")
    fit = keep(rows.select("x").distinct(), "distinct")
    n, size = fit.agg(F.count("*"), F.max(F.size("x"))).first()
    names = ("component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if not size:
        return rows.where("false").selectExpr("id", *[f"cast(null as {t}) {c}" for c, t in (f.split() for f in names.split(", "))]
                                              ).withColumnRenamed("id", id_col)
    sums = _sums(fit, size)
    centre = np.array([s / n for s in sums])
    covariance = _covariance(fit, centre, np.eye(size), n)
    total = np.trace(covariance)
    e, axes = leading_components(covariance, min(components, size))
    held = e > size * EPS * total
    e, basis = e[held], axes[:, held] / np.sqrt(e[held])
    error = float(np.abs(_covariance(fit, centre, basis, n) - np.eye(len(e))).max(initial=0))
    squares = sum(s * s for s in sums)

    def run(batches):
        for b in batches:
            x = _matrix(b.column(1), size)
            own, shared = (x * x).sum(axis=1).tolist(), (x @ np.array(sums)).tolist()
            deviation = [n * (n * a - 2 * c) + squares for a, c in zip(own, shared)]
            white = (x - centre) @ basis
            for k in range(len(e)):
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), *(pa.array(np.full(len(x), value)) for value in (np.int32(k + 1), n)),
                     pa.array(deviation, pa.decimal128(38, 0)), pa.array(white[:, k]),
                     *(pa.array(np.full(len(x), value)) for value in (e[k] / total, error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {names}").withColumnRenamed("id", id_col)
