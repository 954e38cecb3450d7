"""Whitens embeddings with a shifted Cholesky QR factorisation of the centred vectors.

A pass over the vectors divides them by the triangular factors found so far,
by triangular solves, and adds up the Gram matrix of the outcome.  Its
Cholesky factor makes the vectors more nearly orthogonal, and the product of
all factors is the R of a QR factorisation.  Its singular vectors are the
vectors' principal components, without the loss of digits that comes from
taking them from the covariance.  Only sums per pair of dimensions ever reach
the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstar.llm.common import in_small_batches, stored

#: Passes after which the vectors are orthogonal to the last digits; the first one shifts the Gram matrix.
PASSES = 3
#: Components shorter than this share of the longest are rounding errors.
LEAST_SHARE = 1e-10


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Ids and vectors as ``floor(scale * entry)``, for the usable vectors of the most frequent length."""
    entries = F.col(vector_col).cast("array<double>")
    usable = (F.size(entries) > 0) & F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.where(usable)
    length = rows.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    scaled = F.transform(entries, lambda c: F.floor(c * scale).cast("long"))
    return rows.where(F.size(vector_col) == (length[0] if length else 0)).select(F.col(id_col).alias("vec_id"), scaled.alias("x"))


def matrix(batch: pa.RecordBatch, name: str = "x") -> np.ndarray:
    column = batch.column(name)
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors, added up in the tasks and then by entry."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"entry": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    sums = rows.select("x").mapInArrow(parts, f"entry int, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    return np.array([value for _, value in sorted(sums.collect())])


def divided(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor, by forward substitution."""
    for factor in factors:
        solved = np.empty_like(rows)
        for k in range(len(factor)):
            solved[:, k] = (rows[:, k] - solved[:, :k] @ factor[:k, k]) / factor[k, k]
        rows = solved
    return rows


def principal_components(fitted: DataFrame, mean: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances and unit components, one a row, of the vectors in ``fitted``, by falling variance."""
    size, factors, product = len(mean), [], np.eye(len(mean))
    for step in range(PASSES):
        gram = summed(fitted, lambda x: (lambda q: q.T @ q)(divided(x - mean, factors)), "double").reshape(size, size)
        if step == PASSES - 1:
            # Nothing is divided by the last factor, so it may be singular.
            squares, axes = np.linalg.eigh(gram)
            factor = np.linalg.qr(np.sqrt(np.maximum(squares, 0))[:, None] * axes.T, mode="r")
        else:
            shift = 11 * size * (count + size + 1) * np.finfo(float).eps / 2 * np.trace(gram) + np.finfo(float).tiny
            factor = triangle(gram, 0 if step else shift, shift)
        factors.append(factor)
        product = factor @ product
    _, lengths, components = np.linalg.svd(product)
    return lengths**2 / count, components


def triangle(gram: np.ndarray, shift: float, larger: float) -> np.ndarray:
    """Upper Cholesky factor; dimensions that depend on others need the larger shift."""
    for added in (shift, larger):
        try:
            return np.linalg.cholesky(gram + added * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            continue
    raise ValueError("the vectors' entries are too large to be whitened")


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """One row per usable vector and component: the vector's whitened coordinate and how well the components fit.

    Entries are taken as ``floor(scale * entry)``.  Vectors that are null or
    empty, hold null or non-finite entries, or have another length than most
    are left out.  Repeated vectors count once in the fit, but every row comes
    back, also those without an id.  ``deviation`` is the squared distance
    from the mean times the squared number of vectors, exactly, and null where
    it leaves 64 bits.  Directions in which the vectors don't differ are no
    components, so equal vectors and empty tables give no rows.
    """
    rows = stored(in_small_batches(whole_numbers(vectors, id_col, vector_col, scale)), "whole-vectors")
    fitted = stored(rows.select("x").distinct(), "fitted-vectors")
    count = fitted.count()
    kind = "vec_id " + rows.schema["vec_id"].dataType.simpleString() + ", component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not count:
        return rows.sparkSession.createDataFrame([], kind)
    sums = summed(fitted, lambda x: x.sum(axis=0), "long")
    mean = sums / count
    variances, axes = principal_components(fitted, mean, count)
    kept = int((variances[:components] > LEAST_SHARE**2 * variances[0]).sum())
    shares = variances[:kept] / variances.sum() if kept else variances[:0]
    turn = axes[:kept].T / np.sqrt(variances[:kept])
    covariance = summed(fitted, lambda x: (lambda w: w.T @ w)((x - mean) @ turn), "double").reshape(kept, kept) / count
    error = float(np.abs(covariance - np.eye(kept)).max(initial=0))

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch) if batch.num_rows else np.empty((0, len(mean)), np.int64)
            exact = ((count * x - sums) ** 2).sum(axis=1)
            too_large = ((count * x.astype(float) - sums) ** 2).sum(axis=1) >= 2.0**63
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), kept))),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                "n": np.full(len(x) * kept, count),
                "deviation": pa.array(np.repeat(exact, kept), mask=np.repeat(too_large, kept)),
                "whitened": ((x - mean) @ turn).ravel(),
                "explained": np.tile(shares, len(x)),
                "identity_error": np.full(len(x) * kept, error),
            })

    return rows.mapInArrow(coordinates, kind)
