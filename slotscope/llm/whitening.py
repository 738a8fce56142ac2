"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

Centred vectors are the rows of a matrix X. From a first direction v, products X v and
X' u alternate. They give orthonormal right vectors v and left vectors u in which X is bidiagonal.
Its small singular value decomposition yields the principal components and deviations.

Every left vector is X w for some w as short as one row, so it is never stored:
a task derives its part of u from its rows and multiplies it back at once. One pass over
the data makes one step. Each new vector is made orthogonal to all earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

PART_BYTES = 16 << 20
LEAST_DEVIATION = 1e-8  # of the total deviation; what lies below is rounding


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int, total: float,
                  n_components: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest singular values of X, falling, and their right vectors as columns.

    ``product(w)`` returns X'Xw and the squared length of Xw; ``total`` is the sum of all squares in X.
    Steps end when the wanted values have settled and what the steps haven't seen of X is
    smaller than the least of them, or after ``width`` steps, when all of X is seen.
    """
    random = np.random.default_rng(1)
    right, weights, back = (np.zeros((0, width)) for _ in range(3))  # v, w and X'u of each step
    diagonal, above = [], []

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right.T @ (right @ v)
        return v

    tiny = 1e-11 * np.sqrt(total)
    v = random.normal(size=width)
    v /= np.linalg.norm(v)
    for step in range(1, width + 1):
        right = np.vstack((right, v))
        w = v - weights.T @ (back @ v)
        r, square = product(w)
        alpha = np.sqrt(square)
        if alpha > tiny:
            w, r = w / alpha, r / alpha
            overlap = weights @ r
            w, r = w - weights.T @ overlap, r - back.T @ overlap
        else:  # X has nothing in this direction
            alpha, w, r = 0.0, np.zeros(width), np.zeros(width)
        weights, back = np.vstack((weights, w)), np.vstack((back, r))
        diagonal.append(alpha)
        v = orthogonal(r)
        beta = np.linalg.norm(v)
        if step % 8 == 0 or step == width:
            left, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
            unseen = total - np.sum(values ** 2)
            settled = beta * np.abs(left[-1, :n_components]).max() <= 1e-15 * values[0]
            if step == width or step > n_components and settled and unseen < values[n_components - 1] ** 2:
                break
        if beta <= tiny:  # the directions so far are complete in themselves
            beta, v = 0.0, orthogonal(random.normal(size=width))
            v /= np.linalg.norm(v)
        else:
            v = v / beta
        above.append(beta)
    good = values[:n_components] > LEAST_DEVIATION * np.sqrt(total)
    return values[:n_components][good], right.T @ turned[:n_components][good].T


def quantised(vectors: DataFrame, scale: float, offset: int) -> DataFrame:
    """(vec_id, x) with x = floor(scale * component) + offset, for vectors without null or non-finite components.

    Shorter vectors end in components of 0.
    """
    sane = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull()).where(sane)
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    x = F.transform("embedding", lambda c: F.floor(F.lit(float(scale)) * c.cast("double")) + F.lit(offset))
    return rows.select("vec_id", F.concat(x, F.array_repeat(F.lit(offset).cast("long"), F.lit(width) - F.size("embedding"))).alias("x"))


@dataclass
class Whitening:
    """Number and sums of the distinct vectors, and their principal components with variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def apply(self, vectors: DataFrame) -> DataFrame:
        """(vec_id, deviation, whitened) for each row of ``vectors`` (vec_id, x).

        ``whitened`` has one value per component. ``deviation`` is the exact sum of (n x - sums)**2,
        null where that takes more than 64 bits.
        """
        n, sums, turn = self.n, self.sums, self.components / np.sqrt(self.variances)

        def work(batches):
            for batch in batches:
                apart = n * _matrix(batch.column("x"), len(sums)) - sums
                fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
                white = (apart / n) @ turn
                ends = np.arange(len(batch) + 1, dtype=np.int32) * turn.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array((apart ** 2).sum(axis=1), mask=~fits),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))], names=["vec_id", "deviation", "whitened"])

        return vectors.select("vec_id", "x").mapInArrow(work, "vec_id long, deviation long, whitened array<double>")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def fit(vectors: DataFrame, n_components: int = 16) -> Whitening:
    """Learn the whitening of integer vectors (x) of one length; equal vectors count once.

    Fewer components come back if the vectors span fewer dimensions, none if there are no two different ones.
    """
    rows, width = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    if not rows or not width:
        return Whitening(0, np.zeros(width or 0, np.int64), np.zeros((width or 0, 0)), np.zeros(0), 0.0, 0.0)

    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column("x"), width).tobytes()])], names=["block"])

    # Every step starts a task for each part, so parts are few and large.
    parts = 1 + rows * width * 8 // PART_BYTES
    blocks = vectors.select("x").distinct().coalesce(parts).mapInArrow(pack, "block binary").checkpoint().rdd

    def total(part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum over all blocks of what ``part`` makes of each."""
        return blocks.map(lambda row: part(np.frombuffer(row.block, np.int64).reshape(-1, width))).treeReduce(np.add)

    counted = total(lambda x: np.append(x.sum(axis=0), len(x)))
    sums, n = counted[:-1], int(counted[-1])
    floor, rest = sums // n, sums % n / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - floor) - rest

    def product(w: np.ndarray) -> tuple[np.ndarray, float]:
        def part(x):
            x = centred(x)
            u = x @ w
            return np.append(u @ x, u @ u)
        out = total(part)
        return out[:-1], out[-1]

    squares = float(total(lambda x: np.array([(centred(x) ** 2).sum()]))[0])
    if not squares:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    deviations, components = bidiagonalise(product, width, squares, min(n_components, width))
    variances = deviations ** 2 / n
    turn = components / np.sqrt(variances)
    k = len(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ turn
        return np.append(white.T @ white, white.sum(axis=0))

    found = total(moments)
    mean = found[k * k:] / n
    covariance = found[:k * k].reshape(k, k) / n - np.outer(mean, mean)
    return Whitening(n, sums, components, variances, squares / n, float(np.abs(covariance - np.eye(k)).max()))
