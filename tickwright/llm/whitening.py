"""Whitening of embeddings along their leading principal components.

The components come from a block Jacobi-Davidson iteration. The covariance is never formed:
Spark only multiplies it with a few vectors at a time, one pass over the table each. The
driver holds a search space of some tens of vectors. There a Rayleigh-Ritz step gives the
current components; those that reached double precision are locked, and the others are
improved by a correction equation that MINRES solves roughly, again by such products.

Vectors are taken as whole numbers (``floor(SCALE * component)``), so means, deviations and
the number of vectors are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.common import load
from tickwright.llm.vectors import usable_vectors

COMPONENTS = 32
SCALE = 64
# Larger components than this count as non-finite, so that their sums stay exact.
LARGEST = 2.0**40
# Vectors beyond the wanted ones in the first search space, MINRES steps per correction, and
# the search space at which it shrinks to the current components, in multiples of the wanted ones.
SPARE, INNER_STEPS, SPACE = 8, 6, 4
# Partial sums of more tasks than this are added up in Spark before they reach the driver.
DIRECT_TASKS = 64


@dataclass
class Whitening:
    """``count`` vectors with the sums of their whole numbers, and their leading components."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, whole: np.ndarray) -> np.ndarray:
        return (self.count * whole - self.sums) / self.count

    def whitened(self, whole: np.ndarray) -> np.ndarray:
        return self.centred(whole) @ (self.directions / np.sqrt(self.variances))


def whole_vectors(batch: pa.RecordBatch, length: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows with a usable vector and these vectors as whole numbers, per vector length."""
    for rows, vectors in usable_vectors(batch):
        whole = np.floor(SCALE * vectors)
        fine = (np.abs(whole) < LARGEST).all(axis=1)
        if fine.any() and length in (None, vectors.shape[1]):
            yield rows[fine], whole[fine].astype(np.int64)


def _totals(table: DataFrame) -> tuple[int, np.ndarray]:
    """Number and exact sums of the vectors of the most common length."""

    def apply(batches):
        for batch in batches:
            for rows, whole in whole_vectors(batch):
                length = whole.shape[1]
                columns = [np.full(length, length), np.arange(length), np.full(length, len(rows)), whole.sum(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["length", "at", "n", "total"])

    sums = table.select("embedding").mapInArrow(apply, "length long, at long, n long, total long")
    sums = sums.groupBy("length", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = sums.groupBy("length").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "total"))).alias("sums"))
    best = found.orderBy(F.desc("n"), F.desc("length")).first()
    return (best.n, np.array([s.total for s in best.sums])) if best else (0, np.zeros(0, np.int64))


def _summed(table: DataFrame, tasks: int, length: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work`` over all vectors, where it gives one small matrix for a batch."""

    def add(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for matrix in matrices:
            total = matrix if total is None else total + matrix
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.shape[1]])], names=["sum", "width"])

    def parts(batches) -> Iterator[np.ndarray]:
        for batch in batches:
            for data, width in zip(batch.column("sum").to_pylist(), batch.column("width").to_pylist(), strict=True):
                yield np.frombuffer(data).reshape(-1, width)

    schema = "sum binary, width long"
    sums = table.select("embedding").mapInArrow(lambda b: add(work(x) for batch in b for _, x in whole_vectors(batch, length)), schema)
    if tasks > DIRECT_TASKS:
        sums = sums.repartition(isqrt(tasks)).mapInArrow(lambda b: add(parts(b)), schema)
    return sum(np.frombuffer(r["sum"]).reshape(-1, r["width"]) for r in sums.collect())


def _orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the known orthonormal columns."""
    norms = np.linalg.norm(new, axis=0)
    new = new[:, norms > 0] / norms[norms > 0]
    for _ in range(2):
        for basis in known:
            new = new - basis @ (basis.T @ new)
    left, sizes, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, sizes > 1e-10]
    for basis in known:
        left = left - basis @ (basis.T @ left)
    return np.linalg.qr(left)[0]


def _minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column, all advanced together."""

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast_shapes(a.shape, b.shape)), where=b != 0)

    norm = np.linalg.norm(right, axis=0)
    solution, before, way, way_before = (np.zeros_like(right) for _ in range(4))
    vector, left = over(right, norm), norm
    cos, cos_before, sin, sin_before = np.ones_like(norm), np.ones_like(norm), np.zeros_like(norm), np.zeros_like(norm)
    norm = np.zeros_like(norm)
    for _ in range(steps):
        image = product(vector)
        along = (vector * image).sum(axis=0)
        image = image - along * vector - norm * before
        longer = np.linalg.norm(image, axis=0)
        diagonal = cos * along - cos_before * sin * norm
        pivot = np.hypot(diagonal, longer)
        step = over(vector - sin_before * norm * way_before - (sin * along + cos_before * cos * norm) * way, pivot)
        cos_before, cos, sin_before, sin = cos, over(diagonal, pivot), sin, over(longer, pivot)
        solution = solution + cos * left * step
        left = -sin * left
        way_before, way, before, vector, norm = way, step, vector, over(image, longer), longer
    return solution


def leading_components(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors.

    ``product`` multiplies the matrix with the columns it is given. A pair is locked when its
    residual is as small as rounding allows, in order of size.
    """
    count = min(count, size)
    start = np.random.default_rng(0).standard_normal((size, min(size, count + SPARE)))
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _orthonormal(start)
    images = product(basis)
    while True:
        small = basis.T @ images
        ritz_values, turn = np.linalg.eigh((small + small.T) / 2)
        ritz_values, turn = ritz_values[::-1], turn[:, ::-1]
        wanted = count - len(values)
        basis, images = basis @ turn, images @ turn
        ritz, theta = basis[:, :wanted], ritz_values[:wanted]
        residuals = images[:, :wanted] - ritz * theta
        residuals -= locked @ (locked.T @ residuals)
        precise = np.linalg.norm(residuals, axis=0) <= 8 * size * np.finfo(float).eps * max(values.max(initial=0), ritz_values[0], 0)
        whole_space = locked.shape[1] + basis.shape[1] == size
        done = wanted if whole_space else int(np.argmin(np.append(precise, False)))
        locked, values = np.hstack([locked, ritz[:, :done]]), np.append(values, theta[:done])
        if len(values) == count:
            return values, locked
        basis, images = basis[:, done:], images[:, done:]
        ritz, theta, residuals = ritz[:, done:], theta[done:], residuals[:, done:]
        near = np.hstack([locked, ritz])

        def corrected(x: np.ndarray, near: np.ndarray = near, theta: np.ndarray = theta) -> np.ndarray:
            x = x - near @ (near.T @ x)
            x = product(x) - theta * x
            return x - near @ (near.T @ x)

        if basis.shape[1] >= SPACE * count:
            basis, images = basis[:, : count + SPARE], images[:, : count + SPARE]
        new = _orthonormal(_minres(corrected, -residuals, INNER_STEPS), locked, basis)
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])


def fit_whitening(table: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading components of all usable vectors of the most common length.

    Components without variance are left out, so equal vectors have none. None without vectors.
    """
    count, sums = _totals(table)
    if not count:
        return None
    length, tasks = len(sums), table.select("embedding").rdd.getNumPartitions()
    model = Whitening(count, sums, np.zeros((length, 0)), np.zeros(0), 0.0)

    def product(columns: np.ndarray) -> np.ndarray:
        def work(whole: np.ndarray) -> np.ndarray:
            centred = model.centred(whole)
            return centred.T @ (centred @ columns)

        return _summed(table, tasks, length, work) / count

    total = float(_summed(table, tasks, length, lambda x: np.array([[(model.centred(x) ** 2).sum()]]))[0, 0]) / count
    if total == 0:
        return model
    values, directions = leading_components(product, length, components)
    kept = values > length * np.finfo(float).eps * values.max()
    return Whitening(count, sums, directions[:, kept], values[kept], total)


def identity_error(table: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""

    def work(whole: np.ndarray) -> np.ndarray:
        white = model.whitened(whole)
        return white.T @ white

    tasks = table.select("embedding").rdd.getNumPartitions()
    covariance = _summed(table, tasks, len(model.sums), work) / model.count
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector, one row per vector and component.

    Returns vec_id, component (from 1, by falling variance), n (vectors), deviation (squared
    distance from the mean times n squared, exact; null beyond a long), whitened, explained
    (the component's share of all variance) and identity_error. Vectors that are null, empty,
    hold a null, non-finite or huge component or have another length than most are left out.
    Repeated rows count and return as often as they stand; an empty table gives no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(table, components)
    if model is None or not len(model.variances):
        return table.sparkSession.createDataFrame([], schema)
    error, wide = identity_error(table, model), len(model.variances)
    explained = model.variances / model.total_variance

    def apply(batches):
        for batch in batches:
            for rows, whole in whole_vectors(batch, len(model.sums)):
                away = model.count * whole - model.sums
                if (np.square(away.astype(float)).sum(axis=1) < 2.0**62).all():
                    deviation = np.square(away).sum(axis=1).tolist()
                else:
                    exact = [sum(int(v) ** 2 for v in row) for row in away]
                    deviation = [d if d < 2**63 else None for d in exact]
                repeated = np.repeat(np.arange(len(rows)), wide)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(rows[repeated])),
                        pa.array(np.tile(np.arange(1, wide + 1, dtype=np.int32), len(rows))),
                        pa.array(np.full(len(repeated), model.count)),
                        pa.array(deviation, pa.int64()).take(pa.array(repeated)),
                        pa.array(model.whitened(whole).ravel()),
                        pa.array(np.tile(explained, len(rows))),
                        pa.array(np.full(len(repeated), error)),
                    ],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return table.select("vec_id", "embedding").mapInArrow(apply, schema)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings whitened along their leading components."""
    return whiten(load(spark, data_dir, "embeddings"))
