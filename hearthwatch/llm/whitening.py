"""Whitening embeddings along their leading principal components, without ever holding a covariance matrix.

The components come from Chebyshev-filtered subspace iteration. A small block of
vectors is multiplied by the covariance in passes over the distributed rows; a
polynomial of these products damps everything below the block's own spectrum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatch.llm.common import saved
from hearthwatch.llm.vectors import matrix, whole_units

# Vectors iterated beside the wanted ones; the more, the fewer passes over the rows.
GUARD = 28

# Products per filter; more would drown the weaker components in the strongest one's rounding errors.
LARGEST_DEGREE = 12

# Every pass reads the vectors in one task per core, or in more where a task would get more vectors than this.
VECTORS_PER_TASK = 100_000

# An eigenpair counts as exact when its residual is at most this share of the largest eigenvalue.
EXACT = 1e-13


class Covariance:
    """The covariance (divisor n) of the rows ``x`` of a saved table, as something to multiply by."""

    def __init__(self, rows: DataFrame, n: int, sums: list[int]):
        self.rows, self.n = rows, n
        self.mean = np.array([s / n for s in sums])
        self.trace = 0.0

    def times(self, block: np.ndarray) -> np.ndarray:
        """One pass: every task multiplies its centred rows, and Spark adds up the small products."""
        shared, dims = self.rows.sparkSession.sparkContext.broadcast((self.mean, block)), len(block)

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mean, block = shared.value
            total, spread = np.zeros_like(block), 0.0
            for batch in batches:
                centred = matrix(batch.column("x")) - mean
                total += centred.T @ (centred @ block)
                spread += float(np.vdot(centred, centred))
            values = np.append(total, spread)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

        sums = self.rows.mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value"))
        found = np.zeros(block.size + 1)
        for place, value in sums.collect():
            found[place] = value
        shared.unpersist()
        self.trace = found[-1] / self.n
        return found[:-1].reshape(dims, -1) / self.n


def leading_components(covariance: Covariance, dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Rounds of filter, QR and Rayleigh-Ritz go on until every residual is exact
    to rounding, or stops falling because rounding allows no better.
    """
    width, wanted = min(dims, wanted + GUARD), min(dims, wanted)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((dims, width)))[0]
    before = np.inf
    while True:
        product = covariance.times(basis)
        small = basis.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        residual = np.linalg.norm(product - basis * values, axis=0)[:wanted].max()
        if residual <= EXACT * values[0] or width == dims or (residual < 1e-10 * values[0] and residual > before / 2):
            return values[:wanted], basis[:, :wanted]
        before = residual
        basis = np.linalg.qr(_filtered(covariance, basis, product, values, wanted, residual))[0]


def _filtered(
    covariance: Covariance, basis: np.ndarray, product: np.ndarray, values: np.ndarray, wanted: int, residual: float
) -> np.ndarray:
    """The scaled Chebyshev polynomial of the covariance that stays small from 0 up to the block's lowest value.

    ``product`` is the covariance times ``basis``. The degree is what the
    weakest wanted component needs to lose its ``residual``.
    """
    half = max(values[-1], values[0] * 1e-12) / 2
    reach = max(values[wanted - 1] / half - 1, 1 + 1e-6)
    growth = np.log(reach + np.sqrt(reach**2 - 1))
    degree = int(np.clip(np.ceil(np.log(residual / (EXACT * values[0])) / growth), 2, LARGEST_DEGREE))
    first = scale = half / (values[0] - half)
    last, filtered = basis, (product - half * basis) * (scale / half)
    for _ in range(degree - 1):
        new_scale = 1 / (2 / first - scale)
        step = (covariance.times(filtered) - half * filtered) * (2 * new_scale / half)
        last, filtered, scale = filtered, step - scale * new_scale * last, new_scale
    return filtered


def _exact_sums(rows: DataFrame, dims: int) -> tuple[int, list[int]]:
    """How many rows there are, and the exact sum of each dimension."""
    # Halves of 32 bits keep each task's sums within a long.
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(dims, np.int64), np.zeros(dims, np.int64)
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, dims)
            n, high, low = n + len(x), high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        values = [np.arange(dims + 1), np.append(high, n), np.append(low, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["place", "high", "low"])

    total = rows.mapInArrow(sums, "place long, high long, low long").groupBy("place").agg(
        *[F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in ("high", "low")]
    )
    found = {r.place: (int(r.high) << 32) + int(r.low) for r in total.collect()}
    return found.pop(dims, 0) >> 32, [found[k] for k in sorted(found)]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Each row's exact sum of (n x - sum)^2; null where a long can't hold it."""
    largest = n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, sums))
    kind = np.int64 if largest**2 * len(sums) < 2**63 else object
    off = x.astype(kind) * n - np.array(sums, kind)
    return [d if d < 2**63 else None for d in (off * off).sum(axis=1).tolist()]


def whitened_embeddings(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Every embedding on the leading principal components, scaled to variance 1 over the distinct vectors.

    Takes ``vec_id`` and ``embedding``; components are first turned into whole
    units of 1/256. Returns one row per vector and component (from 1):
    ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation`` (exact
    squared distance from the mean, times n squared; null if beyond a long),
    ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Vectors that are null or not finite throughout are left out, and so are
    empty ones and those of another length than most. Repeated rows and rows
    without ``vec_id`` each get their own result. There are fewer components
    where the vectors vary in fewer directions, and none for equal vectors.
    """
    spark = embeddings.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = whole_units(embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("x")), "x")
    usual = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    dims = usual.dims
    rows = rows.where(F.size("x") == dims)
    fit = saved(rows.select("x").distinct())
    n, sums = _exact_sums(fit, dims)
    tasks = max(spark.sparkContext.defaultParallelism, n // VECTORS_PER_TASK)
    covariance = Covariance(fit.coalesce(tasks), n, sums)
    values, vectors = leading_components(covariance, dims, components)
    real = values > max(values[0], 1e-300) * 1e-12
    values, vectors = values[real], vectors[:, real]
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance.times(scaled) - np.eye(len(values))).max())
    shared = spark.sparkContext.broadcast((n, sums, covariance.mean, scaled, values / covariance.trace, error))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, mean, scaled, explained, error = shared.value
        k = len(explained)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(sums))
            count = len(x)
            deviation = pa.array(_deviations(x, n, sums), pa.int64())
            each = pa.array(np.repeat(np.arange(count), k))
            columns = [
                batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                pa.array(np.full(count * k, n)), deviation.take(each), pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, count)), pa.array(np.full(count * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(whiten, schema)
