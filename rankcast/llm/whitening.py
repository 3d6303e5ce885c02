"""Whitening of embeddings: remove the mean, turn the vectors onto their principal components and give each of them variance 1.

Means and covariances are summed up inside the tasks and added by Spark, so only matrices of the vectors' dimension reach the
driver. There the covariance is split by spectral divide and conquer. The polar factor of the shifted matrix maps every eigenvector
to 1 or -1, by the side of the shift on which its eigenvalue lies. It gives projectors onto two invariant subspaces, and each of these is
split again until components remain. The polar factor comes from dynamically weighted Halley steps (QDWH). The small projection
is then sent to all tasks, which whiten their own vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix. Singular values below the rounding error stay between 0 and 1."""
    x, low = a / (np.linalg.norm(a) or 1.0), _EPS
    n = len(a)
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        wa = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        step = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        moved, x = np.linalg.norm(step - x), step
        low = min(1.0, low * (wa + wb * square) / (1 + wc * square))
        if moved < np.cbrt(_EPS) and 1 - low < 10 * _EPS:
            break
    return x


def _split(a: np.ndarray, shift: float) -> tuple[np.ndarray, int, float]:
    """An orthogonal basis whose first columns span the eigenvectors above ``shift``, their number, and what still couples both parts."""
    n = len(a)
    projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
    size = int(np.clip(round(np.trace(projector)), 0, n))
    if size in (0, n):
        return np.eye(n), size, np.inf
    basis = np.linalg.qr(projector @ np.random.default_rng(7).standard_normal((n, size)))[0]
    basis = np.linalg.qr(projector @ basis, mode="complete")[0]
    return basis, size, float(np.linalg.norm(basis[:, size:].T @ a @ basis[:, :size]))


def leading_eigenvectors(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Parts in which all eigenvalues are equal up to rounding are not split further; any basis of them is right.
    """
    scale = float(np.linalg.norm(a)) or 1.0

    def solve(part: np.ndarray, count: int) -> np.ndarray:
        n = len(part)
        middle = np.trace(part) / n
        spread = np.linalg.norm(part - middle * np.eye(n))
        if n == 1 or spread <= 4 * _EPS * scale:
            return np.eye(n)[:, :count]
        # The mean always lies between the smallest and the largest eigenvalue; it is moved if one lies right on it.
        tries = (_split(part, middle + move * spread / n) for move in (0.0, 0.31, -0.29, 0.17, -0.13))
        basis, size, coupling = min_coupling(tries, 100 * _EPS * scale)
        if not np.isfinite(coupling):
            return np.eye(n)[:, :count]
        upper = basis[:, :size]
        found = upper @ solve(symmetric(upper.T @ part @ upper), min(count, size))
        if count > size:
            lower = basis[:, size:]
            found = np.hstack([found, lower @ solve(symmetric(lower.T @ part @ lower), count - size)])
        return found

    vectors = solve(symmetric(a), min(count, len(a)))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    return values[order], vectors * signs


def symmetric(a: np.ndarray) -> np.ndarray:
    return (a + a.T) / 2


def min_coupling(tries: Iterator[tuple[np.ndarray, int, float]], enough: float) -> tuple[np.ndarray, int, float]:
    """The first split whose parts are coupled by no more than ``enough``, else the best."""
    best = None
    for split in tries:
        if best is None or split[2] < best[2]:
            best = split
        if best[2] <= enough:
            break
    return best


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening of ``rows`` vectors: ``sums`` and ``mean`` by dimension, ``components`` as columns, their variances, and the variance of all."""

    rows: int
    sums: list
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null or empty and holds only finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & F.coalesce(finite, F.lit(False)))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """A column of lists of ``size`` numbers as rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _in_tasks(vectors: DataFrame, column: str, size: int, kind: str, total: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``total`` of all vectors of each task, one row for each of its entries: ``at`` and ``value``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            if batch.num_rows:
                own = total(matrix(batch.column(0), size))
                out = own if out is None else out + own
        if out is not None:
            yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(out)), pa.int32()), "value": out.tolist()})

    return vectors.select(column).mapInArrow(run, f"at int, value {kind}")


def moments(vectors: DataFrame, column: str, size: int) -> tuple[int, list, np.ndarray, np.ndarray]:
    """Number of vectors, their sums and means by dimension, and their covariance (divided by the number, centred before multiplying).

    Sums of whole numbers are exact. Two passes are made over the vectors.
    """
    whole = vectors.schema[column].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    number, kind = (np.int64, "long") if whole else (np.float64, "double")
    counted = lambda x: np.concatenate([[len(x)], x.astype(number).sum(axis=0)]).astype(number)
    sums = {r["at"]: r["value"] for r in _in_tasks(vectors, column, size, kind, counted).groupBy("at").agg(F.sum("value").alias("value")).collect()}
    if not sums:
        return 0, [], np.zeros(size), np.zeros((size, size))
    n, sums = int(sums[0]), [sums[i + 1] for i in range(size)]
    mean = np.array([s / n for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    parts = _in_tasks(vectors, column, size, "array<double>", products)
    lines = parts.groupBy("at").agg(Summarizer.sum(array_to_vector("value")).alias("value")).collect()
    return n, sums, mean, np.array([r["value"].toArray() for r in sorted(lines, key=lambda r: r["at"])]) / n


def fit_whitening(vectors: DataFrame, column: str = "embedding", count: int = 8) -> Whitening | None:
    """Fit a whitening onto the first ``count`` principal components.

    Vectors with missing or non-finite entries are left out, and so are those of another length than most (of equally frequent
    lengths, the longest counts). Components without variance cannot be scaled and are left out. None if no vector remains. Repeated vectors count as often as they occur.
    """
    vectors = whole_vectors(vectors, column)
    lengths = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    size = lengths["size"]
    n, sums, mean, covariance = moments(vectors.filter(F.size(column) == size), column, size)
    values, components = leading_eigenvectors(covariance, count)
    real = values > size * _EPS * max(float(np.linalg.norm(covariance)), _EPS)
    return Whitening(n, sums, mean, components[:, real], values[real], float(np.trace(covariance)))


def whitened(vectors: DataFrame, model: Whitening, column: str = "embedding", to: str = "whitened") -> DataFrame:
    """The vectors that the model can read, with ``to``, an array with one entry for each component. Other columns stay."""
    size = len(model.mean)
    rows = whole_vectors(vectors, column).filter(F.size(column) == size)
    kept = [c for c in vectors.columns if c != to]
    mean, scaled = model.mean, model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = (matrix(batch.column(column), size) - mean) @ scaled if batch.num_rows else np.empty((0, scaled.shape[1]))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * scaled.shape[1], pa.int32()), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, to])

    rows = rows.select(*kept)
    return rows.mapInArrow(run, rows.withColumn(to, F.array().cast("array<double>")).schema)
