"""Whitening of embeddings: the leading principal components of a corpus, each scaled to variance one.

The covariance matrix is never formed. Its eigenvectors come from block Jacobi-Davidson iterations that only need
products of the matrix with a few vectors, and each such product is one distributed pass over the centred data. Every
outer step takes the best approximations out of a small subspace (Rayleigh-Ritz), locks those whose residual is down to
double precision, and widens the subspace by the solutions of projected correction equations, found by MINRES.

Vectors lie on an integer grid. So equal vectors count once, exactly, and the mean is an exact fraction. Centring comes
before any multiplication, and no precision is lost on data far from zero."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genesieve.llm.storage import saved
from genesieve.llm.vectors import as_matrix, usable_vectors

COMPONENTS = 16
#: Cells of an embedding's unit length, and what is added to keep grid values positive.
GRID, OFFSET = 64, 1_000_000
#: Approximations that are followed beside the wanted ones.
GUARD = 4
#: Steps of MINRES per correction, and the share of the residual at which it stops.
INNER_STEPS, INNER_SHARE = 8, 0.05
OUTER_STEPS = 200
#: The subspace is cut back to twice the wanted size beyond this many times that size.
WIDEST = 5

Product = Callable[[np.ndarray], np.ndarray]


def _over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b != 0)


def _without(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of ``v`` at right angles to an orthonormal basis. The second pass removes what rounding left."""
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def minres(product: Product, right: np.ndarray) -> np.ndarray:
    """Approximate solutions of one symmetric, maybe indefinite system per column; a product serves all columns."""
    norm = np.linalg.norm(right, axis=0)
    x, older, v = np.zeros_like(right), np.zeros_like(right), _over(right, norm)
    w_older, w_old = np.zeros_like(right), np.zeros_like(right)
    beta, left = np.zeros_like(norm), norm.copy()
    cos_old, cos, sin_old, sin = np.ones_like(norm), np.ones_like(norm), np.zeros_like(norm), np.zeros_like(norm)
    for _ in range(INNER_STEPS):
        image = product(v)
        alpha = (v * image).sum(0)
        new = image - alpha * v - beta * older
        new_beta = np.linalg.norm(new, axis=0)
        # the last rotations act on the new column of the tridiagonal matrix, then one more removes its lower entry
        diagonal = cos * alpha - cos_old * sin * beta
        length = np.hypot(diagonal, new_beta)
        w = _over(v - sin_old * beta * w_older - (sin * alpha + cos_old * cos * beta) * w_old, length)
        cos_old, cos, sin_old, sin = cos, _over(diagonal, length), sin, _over(new_beta, length)
        x += cos * left * w
        left = -sin * left
        older, v, beta, w_older, w_old = v, _over(new, new_beta), new_beta, w_old, w
        if (np.abs(left) <= INNER_SHARE * norm).all():
            break
    return x


def leading_eigenpairs(product: Product, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a positive semidefinite matrix, falling, and unit eigenvectors as columns.
    Fewer if the matrix has fewer that differ from zero."""
    k = min(k, size)
    values, locked = np.zeros(0), np.zeros((size, 0))
    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((size, min(size, k + GUARD))))[0]
    images = product(basis)
    greatest = 0.0
    for _ in range(OUTER_STEPS):
        inner = basis.T @ images
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        greatest = max(greatest, theta[0] if len(theta) else 0.0)
        residual = _without(images - basis * theta, locked)
        precise = np.linalg.norm(residual, axis=0) <= size * np.finfo(float).eps * greatest
        # a basis of the whole space leaves nothing to correct
        done = len(theta) if basis.shape[1] + locked.shape[1] == size else int(np.argmin(np.append(precise, False)))
        done = min(done, k - len(values))
        values, locked = np.append(values, theta[:done]), np.hstack([locked, basis[:, :done]])
        theta, basis, images, residual, precise = theta[done:], basis[:, done:], images[:, done:], residual[:, done:], precise[done:]
        wanted = k - len(values)
        if not wanted:
            break
        followed = min(len(theta), wanted + GUARD)
        near = np.hstack([locked, basis[:, :followed]])
        open_ = np.flatnonzero(~precise[:followed])
        shift = theta[open_]
        corrected = minres(lambda v: _without(product(v) - v * shift, near), _without(-residual[:, open_], near))
        if basis.shape[1] + len(open_) > WIDEST * (k + GUARD):
            basis, images = basis[:, : 2 * (k + GUARD)], images[:, : 2 * (k + GUARD)]
        known = np.hstack([locked, basis])
        wider, scale, _ = np.linalg.svd(_without(_over(corrected, np.linalg.norm(corrected, axis=0)), known), full_matrices=False)
        wider = wider[:, scale > 1e-8][:, : size - known.shape[1]]
        if not wider.shape[1]:  # no new direction: go on from a random one
            wider = _without(np.random.default_rng(len(values)).standard_normal((size, 1)), known)
        wider = np.linalg.qr(_without(wider, known))[0]
        basis, images = np.hstack([basis, wider]), np.hstack([images, product(wider)])
    else:
        raise RuntimeError(f"{k - len(values)} components have not reached double precision")
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > size * np.finfo(float).eps * greatest * 16]
    return values[order], locked[:, order]


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct grid vectors with the sums ``total``; ``components`` as columns and their ``variance``."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variance: np.ndarray
    #: Share of the whole variance that each component has.
    explained: np.ndarray
    #: Largest distance of an entry of the whitened covariance from the identity matrix.
    identity_error: float


def centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """``x`` less the mean, rounded once."""
    return (n * x - total) / n


def _summed(fit: DataFrame, what: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all batches of a small array that ``what`` makes of a batch; its numbers are added up by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = what(as_matrix(batch.column("x"), np.int64)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    parts = fit.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return parts.column("value").to_numpy()[np.argsort(parts.column("place").to_numpy())]


def fit_whitening(vectors: DataFrame, k: int = COMPONENTS) -> Whitening | None:
    """Learn from each distinct ``x`` (array<long>, one length) once. None if there is no vector.

    Equal vectors have no variance and give no component; so do directions in which all vectors agree."""
    fit = saved(vectors.select("x").distinct(), "grid_vectors")
    n = fit.count()
    if not n:
        return None
    total = _summed(fit, lambda x: x.sum(0), "long")
    size = len(total)
    trace = _summed(fit, lambda x: np.array([np.square(centred(x, n, total)).sum()]))[0] / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x, n, total)
            return c.T @ (c @ block)

        return _summed(fit, part).reshape(block.shape) / n

    variance, components = leading_eigenpairs(product, size, k) if trace > 0 else (np.zeros(0), np.zeros((size, 0)))
    error = 0.0
    if len(variance):
        scaled = components / np.sqrt(variance)

        def moments(x: np.ndarray) -> np.ndarray:
            y = centred(x, n, total) @ scaled
            return np.vstack([y.T @ y, y.sum(0)])

        found = _summed(fit, moments).reshape(-1, len(variance)) / n
        error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(variance))).max())
    return Whitening(n, total, components, variance, variance / trace if trace > 0 else variance, error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Per row: ``vec_id``, its whitened coordinates, and ``deviation``, its exact squared distance from the mean times
    ``n`` squared (null if that takes more than 64 bits)."""
    scaled = model.components / np.sqrt(model.variance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = model.n * as_matrix(batch.column("x"), np.int64) - model.total
            fits = np.square(apart.astype(float)).sum(1) < 2.0**62.9
            places = np.arange(batch.num_rows + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "deviation": pa.array(np.square(np.where(fits[:, None], apart, 0)).sum(1), mask=~fits),
                "whitened": pa.ListArray.from_arrays(places, pa.array(((apart / model.n) @ scaled).ravel())),
            })

    return vectors.select("vec_id", "x").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def on_grid(vectors: DataFrame) -> DataFrame:
    """Usable embeddings as integers ``x``: 64 cells per unit, moved by a million."""
    cell = lambda c: F.floor(c.cast("double") * GRID) + F.lit(OFFSET).cast("long")
    return usable_vectors(vectors).select("vec_id", F.transform("embedding", cell).alias("x"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings in the sixteen leading components of the corpus, one row per vector and component."""
    vectors = on_grid(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(vectors)
    if model is None or not len(model.variance):
        return spark.createDataFrame([], columns)
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.get(F.lit(model.explained.tolist()), F.col("place"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
