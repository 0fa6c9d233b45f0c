"""Whitening of embeddings: their strongest components, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.llm.vectors import on_grid, rows_of, usual_length
from retail_warehouse.session import new_run_dir

#: Points of the contour integral in the upper half plane.
CONTOUR_POINTS = 8


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of symmetric ``a``."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def inertia_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed ``shift``: its positive pivots once shifted."""
    count, pivot = 0, 1.0
    for d, b in zip(diagonal.tolist(), [0.0, *off.tolist()]):
        pivot = (d - shift) - b * b / pivot
        pivot = pivot or -1e-300
        count += pivot > 0
    return count


def eigenpairs_within(a: np.ndarray, low: float, high: float, expected: int) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of symmetric ``a`` in (low, high), falling, and their unit eigenvectors.

    A circle through both ends is integrated by quadrature: each point z
    costs one solve of (z - a) y = q, and the sum filters everything but the
    wanted eigenvectors out of a random subspace. Rayleigh-Ritz extracts them
    from it. ``expected`` is the count known from inertia; while it is not met,
    the subspace grows.
    """
    n, rng = len(a), np.random.default_rng(5)
    centre, radius = (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(CONTOUR_POINTS) + 0.5) / CONTOUR_POINTS
    width = min(n, 2 * expected + 4)
    while True:
        q, residual = rng.standard_normal((n, width)), np.inf
        for _ in range(40):
            total = np.zeros_like(q)
            for turn in np.exp(1j * angles):
                z = centre + radius * turn
                total += (radius * turn * np.linalg.solve(z * np.eye(n) - a, q.astype(complex))).real / CONTOUR_POINTS
            basis, _ = np.linalg.qr(total)
            values, inner = np.linalg.eigh(basis.T @ a @ basis)
            q = basis @ inner
            inside = np.flatnonzero((values > low) & (values < high))[::-1]
            before, residual = residual, np.abs(a @ q[:, inside] - q[:, inside] * values[inside]).max(initial=0.0)
            if len(inside) == expected and residual < 1e-12 and residual >= before / 2:  # as exact as doubles allow
                break
        if len(inside) == expected or width == n:
            return values[inside], q[:, inside] / np.linalg.norm(q[:, inside], axis=0)
        width = min(n, 2 * width)


def strongest_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and eigenvectors (columns); components without variance are left out."""
    trace = float(np.trace(covariance))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    a = covariance / trace  # eigenvalues now lie within 0 and 1
    t = tridiagonal(a)
    least = 1e-13
    k = min(k, inertia_above(*t, least))
    # Bounds by bisection: above the largest value, and between the k-th and the next or just below close ones.
    ends = []
    for most in (0, k):
        low, high = least, 1.0 + 1e-6
        while high - low > 1e-3 * high:
            middle = (low + high) / 2
            count = inertia_above(*t, middle)
            low, high = (middle, high) if count >= max(most, 1) else (low, middle)
            if most and count == most:
                break
        ends.append(low if most else high)
    values, vectors = eigenpairs_within(a, ends[1], ends[0], inertia_above(*t, ends[1]))
    values, vectors = values[:k], vectors[:, :k]
    largest = vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])]
    return values * trace, vectors * np.sign(largest)


def second_moments(x: DataFrame, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of the outer products of all vectors after ``centred``; one matrix a task goes into the shuffle."""
    def partial(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                y = centred(rows_of(batch.column("x")))
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.reshape(-1))], ["at", "value"])

    out = np.zeros(size * size)
    for r in x.select("x").mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        out[r["at"]] = r["value"]
    return out.reshape(size, size)


@dataclass
class Whitening:
    """Centre, eigenvalues and eigenvectors of the distinct vectors of a table."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.sums / self.n) @ self.vectors) / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Sum over dimensions of (n * x - sum)**2, exactly."""
        far = self.n * x - self.sums
        if np.abs(far).max(initial=0) > 3e9 / np.sqrt(len(self.sums)):
            far = far.astype(object)
        return (far * far).sum(1)


def fit_whitening(spark: SparkSession, grid: DataFrame, components: int) -> Whitening | None:
    """Fit on each distinct vector ``x`` of ``grid`` once; None for an empty table.

    The vectors stay distributed. The driver sees their sums and their
    covariance, whose size depends on the number of dimensions only.
    """
    folder = new_run_dir(spark, "whitening")
    grid.select("x").distinct().write.parquet(f"{folder}/distinct")
    x = spark.read.parquet(f"{folder}/distinct")

    def summed(batches):
        n, total = 0, 0
        for batch in batches:
            n, total = n + batch.num_rows, total + rows_of(batch.column("x")).sum(0) if batch.num_rows else total
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), n))], ["at", "total", "n"])

    sums = x.mapInArrow(summed, "at long, total long, n long").groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    n, total = sums[0]["n"], np.array([r["total"] for r in sums])
    covariance = second_moments(x, lambda v: v - total / n, len(total)) / n
    values, vectors = strongest_components(covariance, components)
    model = Whitening(n, total, float(np.trace(covariance)), values, vectors)
    if len(values):
        model.identity_error = float(np.abs(second_moments(x, model.project, len(values)) / n - np.eye(len(values))).max())
    return model


def whitened(spark: SparkSession, vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id",
             vector_col: str = "embedding") -> DataFrame:
    """Every vector's whitened coordinates on the strongest components.

    Components are first put on a grid (times ``scale``, rounded down), so
    that sums are exact. Returns a row per vector and component: the id,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors the
    fit used), ``deviation`` (sum of squares of n * x - sum of all, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the whitened vectors'
    covariance and the identity).

    Vectors that are null, empty, of another length than most, or hold null or
    non-finite components are left out. Repeated vectors count once in the fit
    and get a row each. Fewer components come back if fewer have any variance,
    so equal vectors alone give no row.
    """
    grid = on_grid(vectors, scale, id_col, vector_col)
    grid = grid.where(F.size("x") == usual_length(grid))
    kind = grid.schema["id"].dataType.simpleString()
    shape = f"{id_col} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit_whitening(spark, grid, components)
    if model is None or not len(model.values):
        return spark.createDataFrame([], shape)

    def projected(batches):
        k = len(model.values)
        for batch in batches:
            if batch.num_rows:
                x = rows_of(batch.column("x"))
                each = pa.array(np.repeat(np.arange(len(x)), k))
                rows = len(x) * k
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(rows, model.n)), pa.array([int(d) for d in model.deviations(x)], pa.decimal128(38, 0)).take(each),
                    pa.array(model.project(x).reshape(-1)), pa.array(np.tile(model.values / model.trace, len(x))),
                    pa.array(np.full(rows, model.identity_error))],
                    [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(projected, shape)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their four strongest components; a deviation beyond a long is null."""
    return whitened(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
