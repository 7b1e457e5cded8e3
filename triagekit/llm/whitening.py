"""Whitening of embeddings: leading principal components scaled to unit variance.

Spark reads the vectors twice: once for their sums, once for the covariance of the
centred vectors, which each task adds up for its own rows.  Only the matrix, one number
per pair of dimensions, comes to the driver.  There, Householder reflections make it
tridiagonal, Sturm counts locate the leading eigenvalues by bisection, and inverse
iteration finds their components; those of close eigenvalues are kept orthogonal to
each other.  The projection is broadcast to every task.

Vectors of whole numbers are centred without rounding, however far from zero they lie.
Vectors that are NULL or hold NULL, NaN or infinity take no part, and neither do those
whose length differs from the most frequent one.  Directions without variance have no
component, so equal vectors, a single vector or an empty table give none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Eigenvalues below this share of the largest one are rounding errors.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``components`` has one unit eigenvector a row, by falling eigenvalue."""

    rows: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float


def usable_vector(vector: str | Column) -> Column:
    """True for a vector without NULL, NaN or infinity."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (
        F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def centred(vectors: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """``vectors`` minus the mean of all; for whole numbers only the last step rounds."""
    vectors = vectors if vectors.dtype == np.int64 else vectors.astype(float)
    return (vectors * rows - sums) / rows


def _add_up(vectors: DataFrame, length: int) -> np.ndarray:
    """Sum of every entry of the array column ``vector``."""
    one_row = vectors.agg(*[F.sum(F.col("vector")[k]).alias(str(k)) for k in range(length)]).first()
    return np.array([value or 0 for value in one_row])


def covariance(vectors: DataFrame, rows: int, sums: np.ndarray) -> np.ndarray:
    """Covariance, divisor ``rows``, of the array column ``vector``."""
    length = len(sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            if len(batch):
                own = centred(_matrix(batch.column("vector")), rows, sums)
                total += own.T @ own
        yield pa.RecordBatch.from_pydict({"line": np.arange(length), "vector": pa.array(list(total))})

    parts = vectors.select("vector").mapInArrow(products, "line long, vector array<double>")
    lines = parts.groupBy("line").agg(*[F.sum(F.col("vector")[k]).alias(str(k)) for k in range(length)]).collect()
    found = np.zeros((length, length))
    for line in lines:
        found[line[0]] = line[1:]
    return found / rows


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the similar tridiagonal matrix, and the unit vectors
    of the reflections that lead there."""
    matrix = matrix.copy()
    mirrors = []
    for k in range(len(matrix) - 2):
        mirror = np.zeros(len(matrix))
        mirror[k + 1:] = matrix[k + 1:, k]
        mirror[k + 1] += np.copysign(np.linalg.norm(mirror), mirror[k + 1])
        size = np.linalg.norm(mirror)
        mirror = mirror / size if size > 0 else mirror
        turned = matrix @ mirror
        change = np.outer(2 * (turned - (mirror @ turned) * mirror), mirror)
        matrix -= change + change.T
        mirrors.append(mirror)
    return np.diag(matrix).copy(), np.diag(matrix, 1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling.

    The number of negative pivots of ``matrix - x`` is the number of eigenvalues below x."""
    squares = np.concatenate([[0.0], beside**2])
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    least = 1e-290 * reach.max() + 1e-300
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(count)
    exact = np.finfo(float).eps * np.maximum(np.abs(low), np.abs(high)).max()
    while True:
        middle = (low + high) / 2
        if (high - low <= exact).all():
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for entry, square in zip(diagonal, squares):
            pivot = entry - middle - square / pivot
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        low, high = np.where(below < wanted, middle, low), np.where(below < wanted, high, middle)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit vectors as rows."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    narrow = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = np.abs(narrow).sum(axis=1).max()
    rng = np.random.default_rng(3)
    found = np.zeros((count, len(matrix)))
    for k, value in enumerate(values):
        # Equal eigenvalues are told apart by a shift far below their own precision.
        shifted = narrow - (value + (k + 1) * 1e-15 * scale) * np.eye(len(matrix))
        close = found[:k][np.abs(values[:k] - value) < 1e-3 * scale]
        vector = rng.normal(size=len(matrix))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector = vector / np.linalg.norm(vector)
                vector -= close.T @ (close @ vector)
            vector /= np.linalg.norm(vector)
        found[k] = vector
    for mirror in reversed(mirrors):
        found -= np.outer(2 * (found @ mirror), mirror)
    return values, found


def fit_whitening(table: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """Learn the leading ``components`` from all usable vectors of ``table``."""
    vectors = table.where(usable_vector(table[vector])).select(table[vector].alias("vector"))
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().where("length > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    length, rows = common
    vectors = vectors.where(F.size("vector") == length)
    sums = _add_up(vectors, length)
    matrix = covariance(vectors, rows, sums)
    if not np.trace(matrix) > 0:
        return Whitening(rows, sums, np.zeros(0), np.zeros((0, length)), 0.0)
    values, found = leading_components(matrix, min(components, length))
    real = values > NO_VARIANCE * values[0]
    return Whitening(rows, sums, values[real], found[real], float(np.trace(matrix)))


def whiten(table: DataFrame, model: Whitening, vector: str = "embedding", out: str = "whitened") -> DataFrame:
    """The rows of ``table`` that the model covers, with the array column ``out``: one number
    per component, uncorrelated and of unit variance over the vectors that the model was learned from."""
    shared = table.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        model = shared.value
        if not len(vectors):
            return pa.array([], pa.list_(pa.float64()))
        scaled = (model.components / np.sqrt(model.eigenvalues)[:, None]).T
        return pa.array(list(centred(_matrix(vectors), model.rows, model.sums) @ scaled), pa.list_(pa.float64()))

    rows = table.where(usable_vector(table[vector]) & (F.size(table[vector]) == len(model.sums)) & F.lit(model.rows > 0))
    kept = [rows[name] for name in table.columns if name != out]
    return rows.select(*kept, project(rows[vector]).alias(out))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float | None:
    """Largest absolute entry of the covariance of ``column`` minus the identity."""
    vectors = whitened.select(whitened[column].alias("vector"))
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("length")).first()
    if not size["length"]:
        return None
    found = covariance(vectors, size["rows"], _add_up(vectors, size["length"]))
    return float(np.abs(found - np.eye(size["length"])).max())
