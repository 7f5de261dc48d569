"""Whitening of embeddings: uncorrelated components of unit variance, from covariances without rounding.

Every entry is scaled to an integer.  The covariance of two dimensions follows from variances alone (polarisation): the
variance of their sum, less both of their own, is twice their covariance.  So the cluster only sums squares of centred
integers, for every dimension and every sum of two.  These sums are exact in any order, and retried or rearranged tasks
change nothing.  The matrix has one row for each dimension and is decomposed on the driver.

Defined results: rows whose vector is null, empty, or holds null or non-finite entries are left out, and so are
vectors of another length than most.  Entries beyond 2^34 count as that bound.  Repeated rows count each time, a null
``vec_id`` is kept, and an empty table gives no rows.  Dimensions that don't vary, or depend on others, give no
component.  A ``deviation`` outside BIGINT is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navstream.llm.arrow import map_columns

SCALE = 64
COMPONENTS = 32
#: Largest scaled entry, and the largest whose squares are summed in machine integers over ``ROWS_AT_ONCE`` rows.
LARGEST = 1 << 40
SMALL = 1 << 22
ROWS_AT_ONCE = 4096
WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


@dataclass
class Whitening:
    """``n`` fitted vectors, sums of their scaled entries, and the components as columns, by falling variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, scaled: np.ndarray) -> np.ndarray:
        means = np.array([total / self.n for total in self.sums])
        return (scaled - means) @ self.directions / np.sqrt(self.variances)

    def deviations(self, scaled: np.ndarray) -> list[int | None]:
        """For each vector, the exact sum of squares of ``n`` times its distance from the mean in each dimension."""
        far = (((scaled - np.array(self.sums, "f8") / self.n) * self.n) ** 2).sum(axis=1) > 2.0**62
        wrapped = np.array([total % (1 << 64) for total in self.sums], "u8").view("i8")
        found = ((scaled * self.n - wrapped) ** 2).sum(axis=1).tolist()
        for row in np.flatnonzero(far).tolist():
            exact = sum((x * self.n - total) ** 2 for x, total in zip(scaled[row].tolist(), self.sums))
            found[row] = exact if exact < 1 << 63 else None
        return found


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that take part."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"))
    whole = whole.where(finite & (F.size("embedding") > 0))
    length = F.size("embedding")
    most = whole.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(length == (most["length"] if most else 0))


def scaled_entries(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of integers."""
    entries = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return np.floor(np.clip(entries * SCALE, -LARGEST, LARGEST)).astype("i8")


def _summed(vectors: DataFrame, kind: str, measure: Callable[[np.ndarray], np.ndarray]) -> tuple[int, list]:
    """The number of vectors, and the sum of what ``measure`` gives for all of them; tasks add up theirs first."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        n, total = 0, None
        for batch in batches:
            scaled = scaled_entries(batch)
            for at in range(0, len(scaled), ROWS_AT_ONCE):
                found = measure(scaled[at : at + ROWS_AT_ONCE])
                total = found if total is None else total + found
            n += len(scaled)
        if n:
            yield {"place": np.arange(len(total)), "n": np.full(len(total), n), "total": total.tolist()}

    parts = map_columns(vectors, f"place int, n bigint, total {kind}", task)
    rows = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect()
    return (rows[0].n if rows else 0), [row.total for row in rows]


def _squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension i, each followed by those of its sums with every later one."""
    large = np.abs(centred).max(axis=1) > SMALL
    found = []
    for rows in (centred[~large], centred[large].astype(object)):  # unbounded integers for the large ones
        parts = []
        for i in range(rows.shape[1]):
            sums = rows[:, i:] + rows[:, i : i + 1]
            sums[:, 0] = rows[:, i]
            parts.append((sums * sums).sum(axis=0))
        found.append(np.concatenate(parts).astype(object))
    return found[0] + found[1]


def covariances(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from ``rest``, the sums of the centred entries, and the result of :func:`_squares`.

    Centring subtracts whole numbers, so ``rest`` is not quite zero.
    """
    size = len(rest)
    first, second = np.triu_indices(size)
    # n^2 times the variance of each dimension, and of each sum of two
    spread = [
        n * square - (rest[i] if i == j else rest[i] + rest[j]) ** 2
        for i, j, square in zip(first.tolist(), second.tolist(), squares)
    ]
    own = [x for i, j, x in zip(first.tolist(), second.tolist(), spread) if i == j]
    matrix = np.empty((size, size))
    for i, j, both in zip(first.tolist(), second.tolist(), spread):
        matrix[i, j] = matrix[j, i] = both / n**2 if i == j else (both - own[i] - own[j]) / (2 * n**2)
    return matrix


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening:
    """The ``most`` widest components of :func:`usable_vectors`, and how far the whitened vectors are from uncorrelated."""
    exact = "decimal(38,0)"
    n, sums = _summed(vectors, exact, lambda scaled: scaled.sum(axis=0).astype(object))
    sums = [int(x) for x in sums]
    if not n:
        return Whitening(0, sums, np.empty((0, 0)), np.empty(0), np.empty(0))
    centre = [round(total / n) for total in sums]
    _, squares = _summed(vectors, exact, lambda scaled: _squares(scaled - np.array(centre)))
    matrix = covariances(n, [total - n * c for total, c in zip(sums, centre)], [int(x) for x in squares])
    variances, directions = np.linalg.eigh(matrix)
    widest = np.argsort(-variances, kind="stable")[:most]
    widest = widest[variances[widest] > np.trace(matrix) * len(matrix) * np.finfo("f8").eps]
    found = Whitening(n, sums, directions[:, widest], variances[widest], variances[widest] / max(np.trace(matrix), 1e-300))

    def products(scaled: np.ndarray) -> np.ndarray:
        whitened = found.project(scaled)
        return (whitened.T @ whitened).ravel()

    if len(widest):
        _, together = _summed(vectors, "double", products)
        covariance = np.array(together).reshape(len(widest), -1) / n
        found.identity_error = float(np.abs(covariance - np.eye(len(widest))).max())
    return found


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """One row for each vector and component, numbered from 1."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        k = len(fitted.variances)
        for batch in batches if k else ():
            scaled = scaled_entries(batch)
            for at in range(0, len(scaled), ROWS_AT_ONCE):
                rows = scaled[at : at + ROWS_AT_ONCE]
                which = np.repeat(np.arange(len(rows)), k)
                yield {
                    "vec_id": batch.column("vec_id").slice(at, len(rows)).take(pa.array(which)),
                    "component": np.tile(np.arange(1, k + 1), len(rows)),
                    "n": np.full(len(which), fitted.n),
                    "deviation": pa.array(fitted.deviations(rows), "int64").take(pa.array(which)),
                    "whitened": fitted.project(rows).ravel(),
                    "explained": np.tile(fitted.explained, len(rows)),
                    "identity_error": np.full(len(which), fitted.identity_error),
                }

    return map_columns(vectors, WHITENED, task)
