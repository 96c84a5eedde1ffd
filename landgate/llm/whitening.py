"""Embedding whitening: the strongest principal components, each scaled to unit variance.

The components are eigenvectors of the covariance matrix V, which is never formed. A block of directions Q is
improved by Chebyshev-filtered subspace iteration. Each pass over the data computes V Q from the centred vectors;
the passes of one filter follow the recurrence of a Chebyshev polynomial that stays small over the spectrum
below the block and grows fast above it. After each filter Q is made orthonormal, and the Rayleigh-Ritz
step turns it into approximate eigenvectors. The iteration ends when the residual of every wanted pair is down at rounding
error, or stops falling there; otherwise it raises an error after ``max_filters``.

Vectors are packed into blocks of rows once. A pass sends one small matrix from each task through a keyed sum, so what
reaches the driver depends on the number of dimensions alone.

Defined results for odd input: vectors that are null, hold null or non-finite entries, or differ in length from the most
common length (the greatest of equally common ones) are left out of the fit and the result; repeated rows each count;
directions without variance give no component; an empty table gives a model without components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landgate.session import materialize

# Directions carried along beside the wanted ones; they set the edge of the damped spectrum.
GUARDS, DEGREE = 16, 10
ROUNDING = 1e-14


@dataclass
class Whitening:
    """``n`` vectors with these ``sums`` (one a dimension, of the column's own type), the ``variances`` along the unit
    ``components`` (one a row, strongest first), the ``total`` variance and the greatest relative ``residual``."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total: float
    residual: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def usable(rows: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Rows whose vector is complete, finite and of the most common length."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = rows.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    lengths = rows.groupBy(F.size(vector_col).alias("size")).count().agg(F.max(F.struct("count", "size"))).first()[0]
    return rows.where(F.size(vector_col) == (lengths["size"] if lengths else 0))


def _matrices(batches: Iterator[pa.RecordBatch], d: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch.column("block"):
            yield np.frombuffer(block.as_buffer(), np.float64).reshape(-1, d)


def _product(blocks: DataFrame, mean: np.ndarray, q: np.ndarray, n: int) -> np.ndarray:
    """V Q, from one pass over the blocks."""
    d, k = q.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, k))
        for rows in _matrices(batches, d):
            centred = rows - mean
            total += centred.T @ (centred @ q)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(d * k)), pa.array(total.ravel())], ["at", "value"])

    sums = blocks.mapInArrow(multiply, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(d * k)
    out[sums["at"]] = sums["value"]
    return out.reshape(d, k) / n


def fit(rows: DataFrame, n_components: int = 8, vector_col: str = "vector", max_filters: int = 40, seed: int = 0) -> Whitening:
    """The ``n_components`` strongest components of the usable vectors."""
    rows = usable(rows, vector_col).select(F.col(vector_col).alias("vector"))
    entries = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.count("*").alias("n"), F.sum("x").alias("sum")).orderBy("at").collect()
    if not entries:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    n, sums, d = entries[0]["n"], [r["sum"] for r in entries], len(entries)
    mean = np.array([s / n for s in sums])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            squares = np.square(vectors.reshape(-1, d) - mean).sum()
            yield pa.RecordBatch.from_arrays([pa.array([vectors.tobytes()], pa.binary()), pa.array([squares])], ["block", "squares"])

    blocks = materialize(rows.mapInArrow(pack, "block binary, squares double"))
    total = blocks.agg(F.sum("squares")).first()[0] / n
    blocks = blocks.select("block")
    k = min(d, n_components + GUARDS)
    wanted = min(d, n_components)
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((d, k)))[0]
    before = np.inf
    for _ in range(max_filters):
        vq = _product(blocks, mean, q, n)
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        scale = max(values[0], np.finfo(float).tiny)
        residual = float(np.linalg.norm(vq - q * values, axis=0)[:wanted].max() / scale)
        # Rounding in the sums keeps the residual from falling further.
        if k == d or residual <= ROUNDING or (residual <= 1e3 * ROUNDING and residual >= before / 2):
            break
        before = residual
        # The damped interval reaches from 0 to the weakest direction of the block.
        half = max(values[-1], 1e-12 * scale) / 2
        last, current = q, (vq - half * q) / half
        for _ in range(DEGREE - 1):
            last, current = current, 2 / half * (_product(blocks, mean, current, n) - half * current) - last
        q = np.linalg.qr(current / np.linalg.norm(current, axis=0))[0]
    else:
        raise RuntimeError(f"the components have not settled after {max_filters} filters (residual {residual:.1e})")
    kept = np.flatnonzero(values[:wanted] > 1e-12 * max(total, np.finfo(float).tiny))
    return Whitening(n, sums, q.T[kept], values[kept], total, residual)


def whiten(rows: DataFrame, model: Whitening, vector_col: str = "vector", name: str = "whitened") -> DataFrame:
    """Usable rows with their ``whitened`` vector: the centred one along each component, over its standard deviation."""
    rows = rows.where(F.size(vector_col) == len(model.sums)) if model.n else rows.limit(0)
    axes = F.array(*[F.array(*map(F.lit, axis)) for axis in (model.components.T / np.sqrt(model.variances)).T.tolist()])
    axes = axes.cast("array<array<double>>")
    mean = F.array(*map(F.lit, model.mean.tolist())).cast("array<double>")
    centred = F.zip_with(vector_col, mean, lambda x, m: x - m)
    dot = lambda v: F.transform(axes, lambda axis: F.aggregate(
        F.zip_with(v, axis, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x))
    return rows.withColumn(name, F.transform(F.array(centred), dot)[0])


def identity_error(whitened: DataFrame, k: int, name: str = "whitened") -> float:
    """The largest absolute entry of the covariance matrix of whitened vectors minus the identity."""
    at = [F.col(name)[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = whitened.agg(*[F.covar_pop(at[i], at[j]) for i, j in pairs]).first() if pairs else []
    return max((abs(x - (i == j)) for x, (i, j) in zip(found, pairs)), default=0.0)
