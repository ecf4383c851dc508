"""Whitening of embeddings along their strongest principal components.

The components come from a Chebyshev-filtered subspace iteration. A block of
directions is multiplied again and again by the covariance matrix, which is
never built: each multiplication is one distributed pass that sums
``Xt (X Q)`` over centred rows. A Chebyshev recurrence over these products
damps everything inside the unwanted part of the spectrum; QR and a
Rayleigh-Ritz step then turn the block into component estimates, until the
residual of each certifies it to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxdata.llm.vectors import Blocks, as_matrix
from boxdata.session import ship_package

#: Residual, as a share of the largest variance, at which a component counts as exact.
EXACT = 1e-13
#: The same where rounding keeps a residual from falling any further.
ROUNDED = 1e-9
#: Most products in one filter, and the most by which it may raise the first component over the last wanted.
DEGREE, SPREAD = 12, 1e6


class Whitening(NamedTuple):
    """What :func:`fit` learned from ``n`` vectors; ``directions`` has one column per component."""
    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _growth(t: float) -> float:
    """Factor by which a Chebyshev polynomial grows per degree at ``t`` (at least 1)."""
    return abs(t) + max(t * t - 1, 0.0) ** 0.5


def fit(rows: DataFrame, components: int = 8, guard: int = 32, seed: int = 7, rounds: int = 100) -> Whitening | None:
    """Mean, strongest components and their variances of the vectors in column ``x`` (whole numbers, one length).

    Every row counts, repeated ones as often as they appear. Components
    without variance are left out, so there may be fewer than asked for;
    of components with equal variance any basis may come. None if there are
    no rows. ``guard`` more directions than asked for speed up convergence.
    """
    blocks = Blocks(rows)
    counted = blocks.total(lambda x: np.append(x.sum(0), len(x)))
    if counted is None:
        return None
    n, sums = int(counted[-1]), [int(s) for s in counted[:-1]]
    mean, width = np.array([s / n for s in sums]), len(sums)

    def covariance_times(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)
        return blocks.total(product) / n

    total = float(blocks.total(lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n
    size = min(width, components + guard)
    wanted = min(components, size)
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, size)))[0]
    low, before = None, np.inf
    for _ in range(rounds):
        z = covariance_times(q)
        h = q.T @ z
        values, turn = np.linalg.eigh((h + h.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, z = q @ turn, z @ turn
        left = np.linalg.norm(z[:, :wanted] - q[:, :wanted] * values[:wanted], axis=0).max() / max(values[0], 1e-300)
        if values[0] <= 0 or size == width or left <= EXACT or before / 2 < left <= ROUNDED:
            break
        before = left
        # The unwanted spectrum ends at the block's smallest value. Its lower end is a guess that
        # is corrected: values below it are raised by the filter, and then show up in the block.
        high = values[-1]
        guess = max(0.0, 2 * high - values[0])
        low = guess if low is None else min(low, guess)
        centre, half = (low + high) / 2, max((high - low) / 2, 1e-12 * values[0])
        ratio = _growth((values[0] - centre) / half) / _growth((values[wanted - 1] - centre) / half)
        degree = int(np.clip(np.log(SPREAD) / np.log(ratio), 2, DEGREE)) if ratio > 1 else DEGREE
        last, now = q, (z - centre * q) / half
        for _ in range(degree - 1):
            last, now = now, 2 * (covariance_times(now) - centre * now) / half - last
        q = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    else:
        raise RuntimeError(f"components not certified after {rounds} rounds: residual {left:.1e}")

    there = values[:wanted] > 1e-12 * max(total, 1e-300)
    directions, variances = q[:, :wanted][:, there], values[:wanted][there]
    found = Whitening(n, sums, directions, variances, total, 0.0)
    if not len(variances):
        return found
    made = blocks.total(lambda x: _moments(_project(x, found)))
    centre = made[0] / n
    error = np.abs(made[1:] / n - np.outer(centre, centre) - np.eye(len(variances))).max()
    return found._replace(identity_error=float(error))


def _project(x: np.ndarray, fitted: Whitening) -> np.ndarray:
    return (x - fitted.mean) @ fitted.directions / np.sqrt(fitted.variances)


def _moments(z: np.ndarray) -> np.ndarray:
    return np.vstack([z.sum(0), z.T @ z])


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """``rows`` with ``whitened array<double>``: column ``x`` along each component, at variance 1.

    A column named ``whitened`` is replaced.
    """
    ship_package(rows.sparkSession)
    rows = rows.drop("whitened")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = _project(as_matrix(batch.column("x")), fitted)
                ends = np.arange(0, z.size + 1, z.shape[1], dtype=np.int32) if z.size else np.zeros(len(z) + 1, np.int32)
                made = pa.ListArray.from_arrays(pa.array(ends), pa.array(z.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "whitened"])

    schema = rows.withColumn("whitened", F.array().cast("array<double>")).schema
    return rows.mapInArrow(run, schema)


def deviation(fitted: Whitening, x: str = "x"):
    """Column: sum over dimensions of ``(n * x - sum)**2``, exact; null where that does not fit a long."""
    n, sums = F.lit(fitted.n).cast("long"), F.array(*[F.lit(s).cast("long") for s in fitted.sums])
    apart = F.zip_with(x, sums, lambda a, s: F.try_subtract(F.try_multiply(n, a), s))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, t: F.try_add(total, F.try_multiply(t, t)))
