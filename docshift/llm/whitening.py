"""Whitening of vectors along their leading axes, found by the Jacobi-Davidson method.

The covariance matrix is never built.  Everything that the method needs of it are products with a
few columns at a time, and each product is a Spark job over the centred vectors that returns one row per
dimension.  A subspace is searched by Rayleigh-Ritz.  Each wanted axis that isn't exact yet
extends it by a solution of its projected correction equation, for which a few steps of MINRES do.
Axes are locked, largest variance first, when their residuals are down to rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.components import saved

INNER_STEPS = 6
OUTER_STEPS = 200
EPS = float(np.finfo(float).eps)


class Whitening(NamedTuple):
    n: int  # distinct vectors
    sums: np.ndarray  # per dimension; integers stay exact
    axes: np.ndarray  # one unit column per component
    variances: np.ndarray  # per component, falling
    total: float  # variance over all dimensions
    identity_error: float  # largest entry by which the covariance of the whitened vectors misses the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distance of each row from the mean; integers are subtracted before anything is rounded."""
        return _centred(x, self.n, self.sums)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.variances)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (x * n - sums).astype(float) / n if x.dtype.kind == "i" else x - sums / n


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vector: str, size: int | None = None):
    """Whether a vector is there and holds finite numbers only (and has ``size`` of them)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return (F.size(vector) > 0) & finite & (F.lit(True) if size is None else F.size(vector) == size)


def minres(product: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``A x = b``, one per column, for a symmetric ``product``; columns don't mix."""
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(b, axis=0)
    before, v = np.zeros_like(b), b / np.maximum(beta, tiny)
    w_before, w, x = np.zeros_like(b), np.zeros_like(b), np.zeros_like(b)
    c_before, c, s_before, s, left = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta), beta
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(0)
        p = p - alpha * v - beta * before
        following = np.linalg.norm(p, axis=0)
        delta = c * alpha - c_before * s * beta
        first = np.maximum(np.hypot(delta, following), tiny)
        second, third = s * alpha + c_before * c * beta, s_before * beta
        w_before, w = w, (v - third * w_before - second * w) / first
        c_before, c, s_before, s = c, delta / first, s, following / first
        x = x + c * left * w
        left = -s * left
        before, v, beta = v, p / np.maximum(following, tiny), following
        if not (following > EPS * np.abs(alpha)).any():
            break
    return x


def leading_axes(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(variances, axes) of the ``count`` largest eigenvalues of a symmetric positive ``product`` on ``size`` dimensions."""
    count = min(count, size)
    space = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, count + 4))))[0]
    image = product(space)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    for _ in range(OUTER_STEPS):
        inner = space.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        open_ = count - len(values)
        residual = image[:, :open_] - space[:, :open_] * theta[:open_]
        residual -= locked @ (locked.T @ residual)
        exact = np.linalg.norm(residual, axis=0) <= 4 * size * EPS * max(theta[0], *values[:1], 0)
        done = int(np.argmin(np.append(exact, False)))
        locked, values = np.concatenate([locked, space[:, :done]], 1), np.append(values, theta[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, theta, residual = space[:, done:], image[:, done:], theta[done:], residual[:, done:]
        residual, aim = residual[:, ~exact[done:]], np.flatnonzero(~exact[done:])
        if space.shape[1] + len(aim) > max(3 * count, count + 24):  # start again from the best directions
            space, image = space[:, : count + 4], image[:, : count + 4]
        own = space[:, aim]

        def outside(x: np.ndarray, own: np.ndarray = own) -> np.ndarray:
            """Without what lies along the locked axes and along each column's own axis."""
            x = x - locked @ (locked.T @ x)
            return x - own * (own * x).sum(0)

        shift = theta[aim]
        steps = minres(lambda x: outside(product(outside(x)) - shift * x), -outside(residual), INNER_STEPS)
        known = np.concatenate([locked, space], 1)
        for _ in range(2):
            steps = steps / np.maximum(np.linalg.norm(steps, axis=0), np.finfo(float).tiny)
            steps = steps - known @ (known.T @ steps)
        basis, weight, _ = np.linalg.svd(steps, full_matrices=False)
        basis = basis[:, (weight > 1e-10)][:, : size - known.shape[1]]
        basis = np.linalg.qr(basis - known @ (known.T @ basis))[0]
        if basis.shape[1]:
            space, image = np.concatenate([space, basis], 1), np.concatenate([image, product(basis)], 1)
    raise ArithmeticError("the leading axes were not found to full precision")


def fit(vectors: DataFrame, count: int, vector: str = "vector") -> Whitening | None:
    """The whitening along the ``count`` axes of largest variance, fitted on each distinct vector once.

    Vectors that are null, empty or hold null or non-finite entries are left out, and so are those that lack the
    most frequent length.  Axes without variance are dropped.  None if no vector is left.
    """
    rows = vectors.where(usable(vector)).select(F.col(vector).alias("x"))
    size = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return None
    size = size["size"]
    rows = saved(rows.where(F.size("x") == size).distinct(), "distinct-vectors")
    n = rows.count()
    found = rows.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("total")).toPandas().sort_values("at")
    sums = found["total"].to_numpy()

    def product(columns: np.ndarray, square: bool = False) -> np.ndarray:
        """The covariance matrix times ``columns``; with ``square``, its diagonal."""

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(columns.shape)
            for batch in batches:
                x = _centred(_matrix(batch.column("x")), n, sums)
                total += (x**2).sum(0)[:, None] if square else x.T @ (x @ columns)
            yield pa.record_batch([pa.array(np.arange(size)), *(pa.array(c) for c in total.T)], names)

        names = ["at", *(f"c{k}" for k in range(columns.shape[1]))]
        parts = rows.mapInArrow(partial, "at bigint, " + ", ".join(f"{c} double" for c in names[1:]))
        return parts.groupBy("at").agg(*(F.sum(c).alias(c) for c in names[1:])).toPandas().sort_values("at")[names[1:]].to_numpy() / n

    total = float(product(np.zeros((size, 1)), square=True).sum())
    variances, axes = leading_axes(product, size, count)
    real = variances > 4 * size * EPS * max(variances[0], 0)
    variances, axes = variances[real], axes[:, real]
    error = 0.0
    if len(variances):
        scaled = axes / np.sqrt(variances)
        error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max())
    return Whitening(n, sums, axes, variances, total, error)


def whiten(vectors: DataFrame, model: Whitening, columns: list[str], vector: str = "vector") -> DataFrame:
    """The named columns with ``whitened``, one number per component, for each vector of the model's length that can be used."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                out = model.whitened(_matrix(batch.column(vector)))
                bounds = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
                yield pa.record_batch([*(batch.column(c) for c in columns), pa.ListArray.from_arrays(pa.array(bounds), pa.array(out.ravel()))], [*columns, "whitened"])

    source = vectors.where(usable(vector, len(model.sums))).select(*dict.fromkeys([*columns, vector]))
    kept = "".join(f"`{c}` {source.schema[c].dataType.simpleString()}, " for c in columns)
    return source.mapInArrow(turn, f"{kept}whitened array<double>")
