"""Whiten embeddings: uncorrelated components of unit variance.

The principal components grow with the data. Every partition keeps the
eigenvalues and eigenvectors of what it has read and updates them by one centred
vector at a time: the new eigenvalues are the roots of the secular equation,
after directions that the vector doesn't change have been set aside (deflation).
Partitions are combined the same way, one eigenvector after another. A last pass
over all rows projects them on the combined vectors and solves the small
remaining problem (Rayleigh-Ritz), which removes what rounding has left.

The rows of a block are first folded into as many vectors as there are
dimensions, with the same outer products in sum, so updates are few. What a task
or the driver holds is a matrix of dimensions by dimensions.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.tables import corpus_table, written

COMPONENTS = 32
#: Entries are rounded down to multiples of 1/STEPS and shifted to be positive, so sums are exact.
STEPS, SHIFT = 64, 1_000_000
#: Vectors with a larger entry take no part; their steps would not fit the exact sums.
LARGEST = float(1 << 24)
#: Rows folded together before they update a spectrum.
BLOCK = 8192
_EPS = np.finfo(np.float64).eps


@dataclass
class Spectrum:
    """Eigenvalues in rising order and, as columns, their eigenvectors."""

    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Update to the eigenvalues and eigenvectors of the matrix plus
        ``vector`` times its transpose."""
        along = vector @ self.vectors
        weight = float(along @ along)
        if weight == 0:
            return
        near = 8 * _EPS * max(float(self.values[-1]), weight)
        changed = self._deflate(along, near)
        if len(changed) == 0:
            return
        values, turn = _secular(self.values[changed], along[changed])
        self.values[changed] = values
        self.vectors[:, changed] = self.vectors[:, changed] @ turn
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _deflate(self, along: np.ndarray, near: float) -> np.ndarray:
        """The places that an update changes. Of eigenvectors with the same
        value, all but one are turned until they are at right angles to it."""
        changed: list[int] = []
        size = np.sqrt(along @ along)
        for at in np.flatnonzero(np.abs(along) * size > near):
            if changed and self.values[at] - self.values[changed[-1]] <= near:
                other = changed.pop()
                length = np.hypot(along[other], along[at])
                cos, sin = along[at] / length, along[other] / length
                left, right = self.vectors[:, other].copy(), self.vectors[:, at].copy()
                self.vectors[:, other], self.vectors[:, at] = cos * left - sin * right, sin * left + cos * right
                along[other], along[at] = 0, length
            changed.append(int(at))
        return np.array(changed, dtype=np.int64)

    def merge(self, other: Spectrum) -> Spectrum:
        """The spectrum of both matrices' sum."""
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.add(np.sqrt(value) * vector)
        return self


def _secular(poles: np.ndarray, along: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(poles) + along alongᵀ`` for rising,
    distinct poles and no zero in ``along``.

    Each root lies between two poles and is found as its distance from the nearer
    one, by Newton steps that never leave the known interval."""
    squares = along**2
    size = len(poles)
    ends = np.append(poles[1:], poles[-1] + squares.sum())
    half = (ends - poles) / 2
    left = 1 + (squares[:, None] / (poles[:, None] - (poles + half))).sum(axis=0) >= 0
    left[-1] = True
    from_pole = poles[:, None] - np.where(left, poles, ends)
    low = np.where(left, 0, -half)
    high = np.where(left, half, 0)
    high[-1] = 2 * half[-1]
    step = (low + high) / 2
    for _ in range(200):
        gaps = from_pole - step
        shares = squares[:, None] / gaps
        value = 1 + shares.sum(axis=0)
        low, high = np.where(value < 0, step, low), np.where(value > 0, step, high)
        slope = value + step * (shares / gaps).sum(axis=0)
        with np.errstate(divide="ignore", invalid="ignore"):
            new = step - step * value / slope
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = np.abs(new - step) <= 4 * _EPS * np.abs(new)
        step = np.where(new == 0, step, new)
        if done.all():
            break
    # The vector for which these roots are exact: its eigenvectors are at right angles.
    gaps = from_pole - step
    between = np.subtract.outer(poles, poles).T
    below = np.tril(np.ones((size, size), dtype=bool), -1)
    others = np.where(below, between, np.roll(between, -1, axis=1))
    others[:, -1] = -1
    fitted = np.copysign(np.sqrt(np.abs(np.prod(gaps / others, axis=1))), along)
    vectors = fitted[:, None] / gaps
    return np.where(left, poles, ends) + step, vectors / np.linalg.norm(vectors, axis=0)


@dataclass
class Whitening:
    """A fitted transformation: rows, sums per dimension, and the components
    (columns) with their variances, largest first."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    def shares(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / self.variances.sum()

    def apply(self, steps: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` whitened components of each row."""
        centred = (steps * self.rows - self.sums) / self.rows
        return centred @ self.components[:, :count] / np.sqrt(self.variances[:count])


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield batch.column("steps").slice(start, BLOCK).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(rows: DataFrame, size: int, start: Callable[[], Any], add: Callable[[Any, np.ndarray], Any], merge: Callable[[Any, Any], Any]) -> Any:
    """Fold all rows into one small value, per partition and then in a tree."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = reduce(add, _matrices(batches, size), start())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(value)], pa.binary())], names=["value"])

    values = rows.select("steps").mapInArrow(fold, "value binary").rdd.map(lambda row: pickle.loads(row.value))
    return values.treeReduce(merge, depth=3)


def _added(left: tuple, right: tuple) -> tuple:
    return tuple(a + b for a, b in zip(left, right, strict=True))


def in_steps(vectors: DataFrame) -> DataFrame | None:
    """The usable vectors as whole steps (vec_id, steps), written once; None if
    there are none."""
    cleaned = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = cleaned.where(f"size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) <= {LARGEST})")
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    if common is None:
        return None
    steps = F.transform("vector", lambda x: F.floor(x * STEPS) + SHIFT)
    return written(usable.where(F.size("vector") == common["size"]).select("vec_id", steps.alias("steps")), "embedding-steps")


def fit(rows: DataFrame) -> Whitening:
    """Fit to all rows of ``in_steps``. Directions without variance are left out."""
    size = len(rows.head()["steps"])
    count, sums = _total(rows, size, lambda: (0, np.zeros(size, np.int64)), lambda total, x: (total[0] + len(x), total[1] + x.sum(axis=0)), _added)

    def update(spectrum: Spectrum, steps: np.ndarray) -> Spectrum:
        for vector in np.linalg.qr((steps * count - sums) / count, mode="r"):
            spectrum.add(vector)
        return spectrum

    basis = _total(rows, size, lambda: Spectrum.empty(size), update, Spectrum.merge).vectors

    def project(total: np.ndarray, steps: np.ndarray) -> np.ndarray:
        along = (steps * count - sums) / count @ basis
        return total + along.T @ along

    variances, turn = np.linalg.eigh(_total(rows, size, lambda: np.zeros((size, size)), project, np.add) / count)
    variances, components = variances[::-1], (basis @ turn)[:, ::-1]
    real = variances > size * _EPS * max(variances[0], 0)
    return Whitening(count, sums, components[:, real], variances[real])


def identity_error(rows: DataFrame, fitted: Whitening, count: int) -> float:
    """Largest entry of the whitened rows' covariance minus the identity."""

    def add(total: tuple, steps: np.ndarray) -> tuple:
        white = fitted.apply(steps, count)
        return total[0] + white.sum(axis=0), total[1] + white.T @ white

    means, products = _total(rows, len(fitted.sums), lambda: (np.zeros(count), np.zeros((count, count))), add, _added)
    return float(np.abs(products / fitted.rows - np.outer(means, means) / fitted.rows**2 - np.eye(count)).max())


def _deviations(steps: np.ndarray, fitted: Whitening) -> list[int | None]:
    """For each row, the exact sum of (rows x entry - sum) squared; None where it
    is too large for a long."""
    apart = steps * fitted.rows - fitted.sums
    if float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] < 1 << 62:
        return (apart**2).sum(axis=1).tolist()
    exact = (apart.astype(object) ** 2).sum(axis=1)
    return [value if value < 1 << 63 else None for value in exact]


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whitened embeddings, one row per vector and component: vec_id, component
    (from 1, largest variance first), n (rows fitted), deviation (of the vector
    from the mean, as an exact whole number), whitened, explained (the
    component's share of the variance) and identity_error (one value: how far
    the result is from uncorrelated unit variances).

    Vectors that are null or empty, hold a null, non-finite or huge entry, or
    have another length than most take no part. Repeated rows and null ids stay.
    Directions without variance are no components, so an empty table, a single
    vector or equal vectors give no rows. Other columns play no part."""
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = in_steps(vectors)
    fitted = None if rows is None else fit(rows)
    if fitted is None or len(fitted.variances) == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    count = min(most, len(fitted.variances))
    error, size = identity_error(rows, fitted, count), len(fitted.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch.column("steps").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            every = pa.array(np.repeat(np.arange(len(steps)), count))
            columns = [
                batch.column("vec_id").take(every),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(steps))),
                pa.array(np.full(len(every), fitted.rows)),
                pa.array(_deviations(steps, fitted), pa.int64()).take(every),
                pa.array(fitted.apply(steps, count).ravel()),
                pa.array(np.tile(fitted.shares()[:count], len(steps))),
                pa.array(np.full(len(every), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)


def embedding_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings on their first 32 whitened components."""
    return whiten(corpus_table(spark, base_dir, "embeddings"))
