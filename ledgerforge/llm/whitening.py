"""Whitening of embeddings by a pivoted Cholesky factor and one-sided Jacobi rotations.

The covariance ``V`` is factored into ``L L'`` with the largest remaining variance taken
first, which also shows its rank.  Rotations from the right then make the columns of ``L``
orthogonal without forming ``V`` again: ``V = (L J)(L J)'``, so the squared norms of the
rotated columns are the eigenvalues, small ones as exact as large ones, and the normalised
columns are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.vectors import floored, in_slices, summed, usable_vectors

#: Components are scaled and moved to positive integers, so that sums over all rows are exact.
SCALE, OFFSET = 64, 1_000_000
SWEEPS = 60
PRECISION = np.finfo(float).eps
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to ``matrix``, one column for each unit of rank.

    Rows are in the order of ``matrix``; taken in the order of the pivots they form a triangle.
    """
    left, variances, taken = np.zeros_like(matrix), matrix.diagonal().copy(), np.zeros(len(matrix), bool)
    least = len(matrix) * PRECISION * variances.max(initial=0.0)
    for k in range(len(matrix)):
        pivot = int(variances.argmax())
        if variances[pivot] <= least:
            return left[:, :k]
        column = (matrix[:, pivot] - left[:, :k] @ left[pivot, :k]) / np.sqrt(variances[pivot])
        left[:, k] = np.where(taken, 0.0, column)
        taken[pivot] = True
        variances = np.where(taken, 0.0, variances - left[:, k] ** 2)
    return left


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` rotated from the right until its columns are orthogonal, largest first.

    Each turn rotates disjoint pairs of columns at once; a sweep meets every pair.
    """
    columns = np.vstack([factor.T, np.zeros((factor.shape[1] % 2, len(factor)))])
    order, half = np.arange(len(columns)), len(columns) // 2
    for _ in range(SWEEPS):
        worst = 0.0
        for _ in range(len(columns) - 1):
            p, q = order[:half], order[half:][::-1]
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            sizes = np.sqrt(aa * bb)
            askew = np.abs(ab) > PRECISION * sizes
            worst = max(worst, (np.abs(ab[askew]) / sizes[askew]).max(initial=0.0))
            ratio = (bb - aa) / np.where(askew, 2 * ab, 1.0)
            tangent = np.where(askew, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            sine = cosine * tangent
            columns[p], columns[q] = cosine[:, None] * a - sine[:, None] * b, sine[:, None] * a + cosine[:, None] * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst <= len(factor) * PRECISION:
            break
    norms = (columns**2).sum(axis=1)
    return columns[np.argsort(-norms, kind="stable")][: factor.shape[1]].T


@dataclass
class Whitening:
    """``components`` are unit columns with falling ``eigenvalues``; ``total`` is the variance in all directions."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.components / np.sqrt(self.eigenvalues))

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The squared distance of ``n * x`` from the sums, exact; NULL where a long can't hold it."""
        apart = self.n * x - self.sums
        beyond = (apart.astype(float) ** 2).sum(axis=1) >= float(1 << 63)
        return pa.array((apart * apart).sum(axis=1), mask=beyond)


def _integers(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return floored(batch["embedding"], width, SCALE) + OFFSET


def learn(vectors: DataFrame, width: int, max_components: int) -> Whitening:
    """Fit on column ``embedding``, vectors of ``width`` finite components.

    Sums are exact; covariances are taken of centred vectors.  Besides sums, ``width``
    squared numbers reach the driver.
    """
    counted = summed(vectors, width + 1, "long", lambda batch: np.append(_integers(batch, width).sum(axis=0), batch.num_rows))
    n, sums = int(counted[-1]), counted[:-1]

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        apart = _integers(batch, width) - sums / n
        return apart.T @ apart

    covariance = summed(vectors, width * width, "double", scatter).reshape(width, width) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :max_components]
    norms = np.sqrt((columns**2).sum(axis=0))
    return Whitening(n, sums, columns / norms, norms**2, float(covariance.trace()))


def whitened_embeddings(vectors: DataFrame, max_components: int = 32) -> DataFrame:
    """Project every vector on the main components of all, each with variance 1.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  A vector that is NULL,
    has a component that is NULL or not finite, or has another length than most, is left
    out; repeated rows count each for itself.  Components ``c`` enter as
    ``floor(64 * c) + 1000000``.

    Returns a row for each vector and component, up to ``max_components`` or the rank:
    ``vec_id``, ``component`` from 1 by falling variance, ``n`` vectors in all,
    ``deviation``, the squared distance between ``n`` times the vector and the sum of all
    (NULL beyond a long), ``whitened``, the share ``explained`` of the whole variance, and
    ``identity_error``, how far the covariance of the result is from the identity at most.
    Without two different vectors there are no components and no rows.
    """
    vectors, width = usable_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding"))
    model = learn(vectors, width, max_components) if width else None
    if model is None or not len(model.eigenvalues):
        return vectors.sparkSession.createDataFrame([], RESULT)
    k = len(model.eigenvalues)

    def squares(batch: pa.RecordBatch) -> np.ndarray:
        found = model.whitened(_integers(batch, width))
        return found.T @ found

    error = float(np.abs(summed(vectors, k * k, "double", squares).reshape(k, k) / model.n - np.eye(k)).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            x = _integers(batch, width)
            ends = pa.array(np.arange(0, k * len(x) + 1, k, dtype=np.int32))
            found = pa.ListArray.from_arrays(ends, pa.array(model.whitened(x).reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], model.deviation(x), found], ["vec_id", "deviation", "values"])

    rows = vectors.mapInArrow(projected, "vec_id long, deviation long, values array<double>")
    shares = F.array(*[F.lit(float(e) / model.total) for e in model.eigenvalues])
    return rows.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
