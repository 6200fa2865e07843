"""Whitening of embeddings: project vectors on their principal components, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 4096  # vectors multiplied at once in a task


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to a symmetric matrix without negative eigenvalues.

    The largest remaining diagonal entry comes next, and the factor ends where
    only rounding errors remain, so it has as many columns as the matrix has
    rank. With rows in the order of the pivots it is lower triangular.
    """
    left, columns = np.diag(matrix).copy(), []
    least = left.max(initial=0.0) * len(left) * np.finfo(float).eps
    for _ in range(len(left)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            break
        column = matrix[:, pivot] - sum((c * c[pivot] for c in columns), np.zeros(len(left)))
        column /= np.sqrt(column[pivot])
        column[left == -np.inf] = 0.0
        left -= column ** 2
        left[pivot] = -np.inf
        columns.append(column)
    return np.array(columns).T.reshape(len(left), len(columns))


def orthogonal_columns(factor: np.ndarray, max_sweeps: int = 60) -> np.ndarray:
    """One-sided Jacobi: turn pairs of columns until all are orthogonal; factor @ factor.T stays the same.

    Each step of a sweep turns disjoint pairs at once, as rounds of a tournament pair its players.
    """
    g = np.hstack((factor, np.zeros((len(factor), factor.shape[1] % 2))))
    size = g.shape[1]
    players = np.arange(size)
    for _ in range(max_sweeps):
        worst = 0.0
        for _ in range(size - 1):
            left, right = players[:size // 2], players[:size // 2 - 1:-1]
            p, q = g[:, left], g[:, right]
            pp, qq, pq = (p * p).sum(0), (q * q).sum(0), (p * q).sum(0)
            scale = np.sqrt(pp * qq)
            turn = np.abs(pq) > np.finfo(float).eps * scale
            worst = max(worst, float(np.max(np.abs(pq[turn]) / scale[turn], initial=0.0)))
            zeta = (qq - pp) / (2 * np.where(turn, pq, 1.0))
            tangent = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            g[:, left], g[:, right] = cosine * (p - tangent * q), cosine * (tangent * p + q)
            players = np.concatenate((players[:1], players[-1:], players[1:-1]))
        if worst < 4 * np.finfo(float).eps:
            break
    return g[:, :factor.shape[1]]


@dataclass
class Whitening:
    """What a set of vectors looks like: how many, their sums, and their components by falling variance (divisor n)."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one unit vector in each column
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.variances.sum()

    def project(self, vectors: np.ndarray, count: int) -> np.ndarray:
        return (vectors - self.sums / self.n) @ (self.components[:, :count] / np.sqrt(self.variances[:count]))


def _matrices(batch: pa.RecordBatch, vector: str) -> Iterator[np.ndarray]:
    for start in range(0, batch.num_rows, ROWS):
        rows = batch.column(vector).slice(start, ROWS)
        yield rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)


def _sums(vectors: DataFrame, vector: str, measure) -> np.ndarray:
    """Add up an array that `measure` takes of each block of vectors.

    Every task adds up its own blocks first, and Spark adds up the tasks'
    arrays by place. Only the total reaches the driver, whose size depends on
    the vectors' length alone.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for block in _matrices(batch, vector):
                total = total + measure(block)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    parts = vectors.select(vector).mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = parts.toPandas().sort_values("place")
    return found["value"].to_numpy()


def fit_whitening(vectors: DataFrame, vector: str) -> Whitening | None:
    """Find the components of all vectors in a column of number arrays, or None when there are no vectors.

    All vectors must be `usable` and of one length. They are centred before
    they are multiplied, so a large common offset costs no precision. The
    scatter matrix is factored by pivoted Cholesky, and one-sided Jacobi works
    directly on the factor: the squared norms of its turned columns are the
    eigenvalues and the normalised columns the components. Directions without
    variance give no component.
    """
    counted = _sums(vectors, vector, lambda block: np.append(block.sum(0), len(block)))
    if not len(counted):
        return None
    sums, n = counted[:-1], int(counted[-1])
    centre = sums / n

    def scatter(block: np.ndarray) -> np.ndarray:
        block = block - centre
        return block.T @ block

    turned = orthogonal_columns(pivoted_cholesky(_sums(vectors, vector, scatter).reshape(len(sums), -1)))
    norms = np.sqrt((turned * turned).sum(0))
    order = np.argsort(-norms, kind="stable")
    return Whitening(n, sums, turned[:, order] / norms[order], norms[order] ** 2 / n)


def whiten(vectors: DataFrame, vector: str, fitted: Whitening, count: int) -> DataFrame:
    """Add `whitened`: each vector's places on the first `count` components, or as many as there are, in units of their deviation."""
    names = [*vectors.columns, "whitened"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [fitted.project(block, count) for block in _matrices(batch, vector)]
            for i, block in enumerate(blocks):
                bounds = np.arange(len(block) + 1, dtype=np.int32) * block.shape[1]
                rows = pa.ListArray.from_arrays(bounds, block.ravel())
                yield pa.RecordBatch.from_arrays([*batch.slice(i * ROWS, ROWS).columns, rows], names=names)

    return vectors.mapInArrow(project, vectors.withColumn("whitened", F.array().cast("array<double>")).schema)


def identity_error(vectors: DataFrame, vector: str, fitted: Whitening, count: int) -> float:
    """Largest difference between the whitened vectors' covariance, taken from all of them, and the identity."""
    size = min(count, len(fitted.variances))

    def products(block: np.ndarray) -> np.ndarray:
        block = fitted.project(block, count)
        return np.append(block.T @ block, block.sum(0))

    found = _sums(vectors, vector, products)
    mean = found[size * size:] / fitted.n
    covariance = found[:size * size].reshape(size, size) / fitted.n - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(size)).max(initial=0.0))
