"""Whitening of embeddings: covariances by polarisation from exact integer squares.

Components are put on an integer grid.  Every dimension, and the sum of every
two, gets its sum of squares around the mean; as
``2 cov(a, b) = var(a + b) - var(a) - var(b)``, these variances alone give the
covariance matrix.  All sums are exact, so it does not depend on how the rows
are spread, and only sums per dimension and pair reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter.llm.staging import Staging

GRID, SHIFT = 64, 1_000_000
LARGEST = 2.0 ** 40  # grid values beyond it count as it
SMALL = 1 << 24  # centred values below it have squares that 64 bits sum up
RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


def on_grid(vectors: DataFrame, staging: Staging, vec_id: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, int]:
    """Rows (vec_id, x) of finite vectors as integers ``floor(64 * c) + 1000000``, and their length.

    Vectors that are null, empty, of another length than most, or hold a null
    or non-finite entry take no part.
    """
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    value = lambda c: F.floor(F.greatest(F.least(c * GRID, F.lit(LARGEST)), F.lit(-LARGEST))).cast("long") + SHIFT
    rows = staging.write(
        vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
        .where(finite & (F.size("vector") > 0)).select("vec_id", F.transform("vector", value).alias("x")), "grid")
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = length[0] if length else 0
    return rows.where(F.size("x") == size), size


def _sums(rows: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], exact: bool = True) -> list:
    """Sums over all vectors of the row (x) of what ``measure`` returns for a matrix of some of them."""
    step = max(1, min(4096, (1 << 20) // size))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            matrix = np.asarray(batch.column(0).flatten()).reshape(-1, size)
            for first in range(0, len(matrix), step):
                part = measure(matrix[first:first + step])
                total = total + (part.astype(object) if exact else part)
        if np.ndim(total):
            values = pa.array([Decimal(v) for v in total.tolist()], pa.decimal128(38, 0)) if exact else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], ["place", "total"])

    kind = "decimal(38,0)" if exact else "double"
    found = rows.select("x").mapInArrow(partial, f"place long, total {kind}").groupBy("place").agg(F.sum("total"))
    values = sorted(found.collect())
    return [int(v) if exact else v for _, v in values]


@dataclass
class Whitening:
    """What the fit found: integer centre and rest of the means, unit components in columns, eigenvalues."""

    n: int
    centre: np.ndarray
    rest: list[int]  # sum of (x - centre) over the fitted vectors, per dimension
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``."""
        centred = (x - self.centre) - np.array([r / self.n for r in self.rest])
        return centred @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact squared distance of each row from the mean, times ``n`` squared."""
        centred, rest = x - self.centre, self.rest
        most = int(np.abs(centred).max(initial=0))
        kind = np.int64 if most * max(most, *map(abs, rest)) * len(rest) < 1 << 62 else object
        centred = centred.astype(kind)
        squares, mixed = (centred * centred).sum(axis=1), (centred * np.array(rest, dtype=kind)).sum(axis=1)
        fixed = sum(r * r for r in self.rest)
        return [self.n * (self.n * s - 2 * m) + fixed for s, m in zip(squares.tolist(), mixed.tolist())]


def covariance(fit: DataFrame, size: int) -> tuple[int, np.ndarray, list[int], np.ndarray]:
    """(rows, centre, rest, covariance matrix) of the vectors ``x`` of ``fit``, each counted."""
    *sums, n = _sums(fit, size, lambda x: np.append(x.sum(axis=0), len(x)))
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], dtype=np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]

    def squares(x: np.ndarray) -> np.ndarray:
        centred = x - centre
        if np.abs(centred).max() >= SMALL:
            centred = centred.astype(object)
        pairs = (centred[:, a:a + 1] + centred[:, a + 1:] for a in range(size - 1))
        return np.concatenate([(values * values).sum(axis=0) for values in (centred, *pairs)])

    found = iter(_sums(fit, size, squares))
    # Around the true mean: the centre is off by rest / n.  All in units of 1 / n^2.
    own = [n * next(found) - r * r for r in rest]
    matrix = np.diag([v / n**2 for v in own])
    for a in range(size - 1):
        for b in range(a + 1, size):
            both = n * next(found) - (rest[a] + rest[b]) ** 2
            matrix[a, b] = matrix[b, a] = (both - own[a] - own[b]) / (2 * n**2)
    return n, centre, rest, matrix


def fit_whitening(fit: DataFrame, size: int, most: int = 16) -> Whitening | None:
    """The ``most`` strongest components of the vectors ``x`` of ``fit``, each counted.

    Directions without any variance have no scale and are left out; without
    any component the result is None.
    """
    if not size:
        return None
    n, centre, rest, matrix = covariance(fit, size)
    eigenvalues, vectors = np.linalg.eigh(matrix)
    eigenvalues, vectors = eigenvalues[::-1], vectors[:, ::-1]
    kept = min(most, int((eigenvalues > eigenvalues[0] * size * 1e-14).sum()) if eigenvalues[0] > 0 else 0)
    if not kept:
        return None
    vectors = vectors[:, :kept]
    strongest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], axis=0)
    model = Whitening(n, centre, rest, vectors * np.sign(strongest), eigenvalues[:kept],
                      (eigenvalues[:kept] / np.trace(matrix)).tolist())

    def products(x: np.ndarray) -> np.ndarray:
        whitened = model.apply(x)
        return (whitened.T @ whitened).ravel()

    found = np.array(_sums(fit, size, products, exact=False)).reshape(kept, kept) / n
    model.identity_error = float(np.abs(found - np.eye(kept)).max())
    return model


def whiten(vectors: DataFrame, staging: Staging, most: int = 16, vec_id: str = "vec_id",
           embedding: str = "embedding") -> DataFrame:
    """Coordinates of every vector on the strongest components, each with variance one.

    One row per vector and component: ``vec_id, component`` (from 1, by falling
    variance), ``n`` (vectors fitted), ``deviation`` (exact squared distance
    from the mean, times ``n`` squared), ``whitened, explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity at most).  Equal grid
    vectors are fitted once and each get their rows, as do repeated and null
    ids.  See :func:`on_grid` for the vectors that take no part.  Without any
    variance there are no components and no rows.
    """
    rows, size = on_grid(vectors, staging, vec_id, embedding)
    model = fit_whitening(staging.write(rows.select("x").distinct(), "fit"), size, most)
    if model is None:
        return vectors.sparkSession.createDataFrame([], RESULT)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(1).flatten()).reshape(-1, size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(Decimal, model.deviations(x)), pa.decimal128(38, 0)),
                 pa.array(list(model.apply(x)), pa.list_(pa.float64()))], ["vec_id", "deviation", "values"])

    explained = F.array(*map(F.lit, model.explained))
    return (rows.mapInArrow(apply, "vec_id long, deviation decimal(38,0), values array<double>")
            .select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
