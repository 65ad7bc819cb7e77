"""Embedding whitening: vectors as uncorrelated components of variance one.

Components are the eigenvectors of the covariance, found by spectral divide and conquer: the
polar factor of the covariance less a shift tells apart the directions that vary more than the
shift from those that vary less. Each of the two subspaces is divided again, until single
directions are left. Polar factors come from QR-based dynamically weighted Halley steps (QDWH).

Spark sums counts, sums and products over all vectors; the covariance, which has only as many
rows as a vector has components, is divided on the driver, and the found directions travel back
with the tasks. Components are scaled to whole numbers first, so sums don't depend on the order
in which they are taken.

Null vectors and those with null, non-finite or huge components, or of another length than
most, take no part. Repeated rows count each time. Directions in which nothing varies are no
components. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.vectors import finite, of_usual_length, whole_numbers

_EPS = np.finfo(float).eps
#: Where to divide next if a shift falls on an eigenvalue, as shares of their spread.
_SHIFTS = (0, 0.07, -0.07, 0.19, -0.19, 0.31, -0.31, 0.43, -0.43)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: 1 or -1 in place of each eigenvalue."""
    x, least = a / np.linalg.norm(a), _EPS
    eye = np.eye(len(a))
    while least < 1 - 8 * _EPS:
        square = least * least
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))[0]
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[:len(a)] @ q[len(a):].T
        x = (x + x.T) / 2
        least = min(1.0, least * (weight + b * square) / (1 + c * square))
    return x


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    size, random = np.linalg.norm(a), np.random.default_rng(3)

    def divide(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, middle = len(part), np.trace(part) / len(part)
        spread = np.linalg.norm(part - middle * np.eye(n))
        if n == 1 or spread <= 4 * n * _EPS * size:
            return np.diag(part).copy(), np.eye(n)
        best = None
        for share in _SHIFTS:
            above = (polar_factor(part - (middle + share * spread / np.sqrt(n)) * np.eye(n)) + np.eye(n)) / 2
            k = round(np.trace(above))
            if not 0 < k < n:
                continue
            basis = np.linalg.qr(above @ random.standard_normal((n, k)))[0]
            basis = np.linalg.qr(above @ basis, mode="complete")[0]
            left_over = np.linalg.norm(basis[:, k:].T @ part @ basis[:, :k])
            if best is None or left_over < best[0]:
                best = left_over, basis, k
            if left_over <= 8 * n * _EPS * size:
                break
        _, basis, k = best
        halves = [divide(side.T @ part @ side) for side in (basis[:, :k], basis[:, k:])]
        return (np.concatenate([values for values, _ in halves]),
                np.hstack([side @ vectors for side, (_, vectors) in zip((basis[:, :k], basis[:, k:]), halves)]))

    values, vectors = divide((a + a.T) / 2)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], scale: int, kind: str) -> np.ndarray:
    """The sum over all vectors of what ``part`` makes of a matrix of them, added up by Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(whole_numbers(batch.column("vector"), scale)).ravel()
        if not np.isscalar(total):
            yield pa.record_batch({"part": pa.array([total.tolist()], pa.list_(pa.int64() if kind == "bigint" else pa.float64()))})

    parts = rows.select("vector").mapInArrow(partial, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    return np.array([r["value"] for r in parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()])


@dataclass
class Whitening:
    """What ``whiten`` learned: the number of vectors, the sums of their scaled components,
    eigenvalues and eigenvectors of the covariance, each one's share of the whole variance, and
    how far the covariance of the whitened vectors is from the identity at most."""
    rows: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, scaled: np.ndarray) -> np.ndarray:
        near = np.array([s // self.rows for s in self.sums])
        rest = np.array([s % self.rows for s in self.sums]) / self.rows
        return (scaled - near - rest) @ self.components / np.sqrt(self.values)


def fit(rows: DataFrame, length: int, most: int, scale: int) -> Whitening | None:
    """The whitening of the ``vector`` column, with ``most`` components at most."""
    sums = _total(rows, lambda x: np.append(x.sum(axis=0), len(x)), scale, "bigint").tolist()
    if not sums:
        return None
    n = sums.pop()
    near = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums]) / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - near).astype(float)
        return centred.T @ centred

    covariance = _total(rows, products, scale, "double").reshape(length, length) / n - np.outer(rest, rest)
    values, vectors = eigenvectors(covariance)
    whole = np.trace(covariance)
    kept = np.flatnonzero(values > length * 64 * _EPS * max(values[0], 0))[:most]
    model = Whitening(n, sums, values[kept], vectors[:, kept], values[kept] / whole if len(kept) else values[:0])
    if len(kept):
        def squares(x: np.ndarray) -> np.ndarray:
            white = model.apply(x)
            return white.T @ white

        found = _total(rows, squares, scale, "double").reshape(len(kept), -1) / n
        model.identity_error = float(np.abs(found - np.eye(len(kept))).max())
    return model


def whiten(vectors: DataFrame, most: int = 32, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector in at most ``most`` uncorrelated components of variance one, the strongest
    first: the id, ``rows`` (vectors that took part), ``deviation`` (the sum of the squares of
    rows * component - sum of components, exact), and the arrays ``whitened`` and ``explained``
    with an entry for each component, and ``identity_error``."""
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(finite(F.col("vector"), scale))
    rows, length = of_usual_length(rows, "vector")
    model = fit(rows, length, most, scale) if length else None

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or model is None:
                continue
            x = whole_numbers(batch.column("vector"), scale)
            most_far = 2.0 * np.abs(x).max() * model.rows + max(abs(s) for s in model.sums)
            far = (x.astype(object) if most_far ** 2 * length >= 2.0 ** 63 else x) * model.rows - np.array(model.sums)
            deviation = [Decimal(int(d)) for d in (far * far).sum(axis=1)]
            yield pa.record_batch({"id": batch.column("id"), "deviation": pa.array(deviation, pa.decimal128(38, 0)),
                                   "whitened": pa.array(model.apply(x).tolist(), pa.list_(pa.float64()))})

    out = rows.mapInArrow(apply, f"id {kind}, deviation decimal(38,0), whitened array<double>")
    explained = F.array(*[F.lit(float(x)) for x in model.explained]) if model else F.array()
    return out.select(F.col("id").alias(id_col), F.lit(model.rows if model else 0).cast("bigint").alias("rows"), "deviation", "whitened",
                      explained.cast("array<double>").alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"))
