"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are put on a grid of steps of 1/``GRID``, so all sums are whole numbers
and no result depends on the order of rows. The covariance is found from
variances alone: besides each dimension's own, that of the sum of every two
dimensions is taken, and ``var(a + b) - var(a) - var(b)`` is twice their
covariance. Each task squares and adds up its rows in numpy, less a whole number
near the mean; Spark adds up the tasks' totals; only one number for each pair of
dimensions reaches the driver, which finds the eigenvectors.

The model is fitted on every distinct vector once, so copies have no weight.

Rows whose vector is NULL, empty, or holds NULL or non-finite entries give no
result. If vectors differ in length, only those of the most frequent length do (the
greater of two as frequent). Directions in which the vectors don't vary are left
out, so a table of copies of one vector gives no rows. Rows that repeat an
identifier are all returned. Finite entries of 2**42 or more are an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.llm.lineage import held

GRID = 256
# Variance below this share of the total is rounding, not a direction of the data.
LEAST_SHARE = 1e-12
ROWS_AT_ONCE = 4096

RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with the given ``sums``; ``axes`` turns centred vectors into whitened components."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.axes

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Exact sum of squares of ``n * x - sums`` for each vector; NULL where it exceeds a long."""
        size = ((vectors * float(self.n) - self.sums) ** 2).sum(1)
        fits = size < 2.0**62
        exact = ((np.where(fits[:, None], vectors, 0) * self.n - np.where(fits[:, None], self.sums, 0)) ** 2).sum(1)
        return pa.array(exact, pa.int64(), mask=~fits)


def on_grid(vector: Column | str) -> Column:
    """The vector in whole steps of 1/``GRID``, rounded down; NULL if any entry is missing or not finite."""
    entries = F.col(vector) if isinstance(vector, str) else vector
    whole = F.forall(entries, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    return F.when(whole & (F.size(entries) > 0), F.transform(entries, lambda c: F.floor(c.cast("double") * GRID)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors in the first column, a bounded number of rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield _matrix(batch.column(0).slice(start, ROWS_AT_ONCE))


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``measure`` of blocks of vectors, added up over all of them; one number for each position."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(measure, _blocks(batches)))
        if isinstance(total, np.ndarray):
            values = pa.array(total.tolist(), pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64())
            yield pa.record_batch([pa.array(np.arange(len(total))), values], ["place", "value"])

    found = vectors.mapInArrow(add_up, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([int(r.value) if kind.startswith("decimal") else r.value for r in found.orderBy("place").collect()], object)


def _exact(block: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """The block less ``centre``, in 64 bits where squares of sums of two entries fit, else in Python's integers."""
    if np.abs(block).max() >= 2**50:
        raise ValueError("entries of embeddings must be below 2**42 in size")
    left = block - centre
    return left if np.abs(left).max() < 2**24 else left.astype(object)


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of squares of each dimension, then of each sum of two dimensions, around ``centre``."""

    def measure(block: np.ndarray) -> np.ndarray:
        left = _exact(block, centre)
        pairs = [((left[:, i : i + 1] + left[:, i + 1 :]) ** 2).sum(0) for i in range(left.shape[1])]
        return np.concatenate([(left**2).sum(0), *pairs]).astype(object)

    return measure


def _covariance(n: int, rest: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Covariances from the sums of squares around a centre at which each dimension still adds up to ``rest``."""
    size = len(rest)
    a, b = np.triu_indices(size, 1)
    variance = n * squares[:size] - rest**2
    of_sums = n * squares[size:] - (rest[a] + rest[b]) ** 2
    found = np.zeros((size, size))
    found[np.diag_indices(size)] = [v / n**2 for v in variance]
    found[a, b] = found[b, a] = [v / (2 * n**2) for v in of_sums - variance[a] - variance[b]]
    return found


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """The whitening of the distinct vectors in the only column of ``vectors``, all of one length."""
    with held(vectors.distinct()) as each_once:
        n = each_once.count()
        if not n:
            return None
        sums = _totals(each_once, lambda block: block.sum(0).astype(object), "decimal(38,0)")
        centre = sums // n
        squares = _totals(each_once, _squares(centre.astype(np.int64)), "decimal(38,0)")
        covariance = _covariance(n, sums - centre * n, squares)
        values, directions = np.linalg.eigh(covariance)
        order = np.argsort(-values, kind="stable")[:components]
        order = order[values[order] > LEAST_SHARE * np.trace(covariance)]
        axes = directions[:, order] / np.sqrt(values[order])
        model = Whitening(n, sums.astype(np.float64), axes, values[order] / np.trace(covariance) if len(order) else values[:0])
        if not len(order):
            return model

        def products(block: np.ndarray) -> np.ndarray:
            white = model.apply(block)
            return np.concatenate([white.sum(0), (white.T @ white).ravel()])

        means, second = np.split(_totals(each_once, products, "double").astype(float) / n, [len(order)])
    error = second.reshape(len(order), -1) - np.outer(means, means) - np.eye(len(order))
    return Whitening(n, sums.astype(np.int64), axes, model.explained, float(np.abs(error).max()))


def whiten(vectors: DataFrame, column: str = "embedding", vec_id: str = "vec_id", components: int = 4) -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling share of the variance.

    ``whitened`` is the component's value and ``deviation`` how far the vector
    is from the mean, as the sum of squares of ``n * x - sum`` (NULL beyond 64 bits).
    ``explained`` is the component's share of the variance, and ``identity_error``
    how far the components' measured covariance is from the identity.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), on_grid(column).alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kind = vectors.select(F.col(vec_id).alias("vec_id")).schema["vec_id"].dataType.simpleString()
    model = None
    if lengths is not None:
        rows = rows.where(F.size("x") == lengths.length)
        model = fit(rows.select("x"), components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, {RESULT}")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.explained)
        for batch in batches:
            block = _matrix(batch.column(1))
            size = len(block)
            row = pa.array(np.repeat(np.arange(size), count))
            yield pa.record_batch(
                {
                    "vec_id": batch.column(0).take(row),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                    "n": pa.array(np.full(size * count, model.n)),
                    "deviation": model.deviations(block).take(row),
                    "whitened": pa.array(model.apply(block).ravel()),
                    "explained": pa.array(np.tile(model.explained, size)),
                    "identity_error": pa.array(np.full(size * count, model.identity_error)),
                }
            )

    return rows.mapInArrow(project, f"vec_id {kind}, {RESULT}")
