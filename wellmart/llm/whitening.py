"""Whitening embeddings: uncorrelated components of equal variance.

Vectors become whole numbers, so the mean and the covariance of the distinct ones
are sums that come out the same in any partitioning. Only these sums, whose size
depends on the vectors' length alone, reach the driver, where the covariance's
largest eigenpairs are found by contour integration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmart.llm.contour_eigen import largest_eigenpairs
from wellmart.llm.integer_vectors import as_matrix, integer_vectors, sum_over_vectors
from wellmart.session import materialize

COMPONENTS = 16

# Entries are counted in steps of 1 / SCALE, from OFFSET on.
SCALE, OFFSET = 64, 1_000_000


@dataclass(frozen=True)
class Whitening:
    """What whitening learnt: number and sums of the distinct vectors, projection, and shares of the variance.

    ``identity_error`` is the largest entry by which the covariance of the whitened vectors differs from the identity.
    """

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, per entry, in whole numbers."""
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n @ self.projection


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn from each distinct vector of the column ``x`` once.

    The number of components is less than asked for where the vectors vary in fewer directions.
    """
    fit = materialize(vectors.select("x").distinct(), "distinct-vectors")
    first = fit.first()
    size = len(first.x) if first else 0
    totals = sum_over_vectors(fit, lambda x: np.append(x.sum(axis=0), len(x)), (size + 1,), np.int64)
    sums, n = totals[:-1], int(totals[-1])
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    # Whole numbers near the mean are small, so their products lose no digits; what the mean lies beside them is taken off after.
    near = sums // n

    def products(x: np.ndarray) -> np.ndarray:
        centered = (x - near).astype(float)
        return centered.T @ centered

    beside = (sums - n * near) / n
    covariance = sum_over_vectors(fit, products, (size, size), np.float64) / n - np.outer(beside, beside)
    values, vectors_of = largest_eigenpairs(covariance, components)
    learnt = Whitening(n, sums, vectors_of / np.sqrt(values), values / np.trace(covariance) if len(values) else values, 0.0)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = learnt.whiten(x)
        return np.vstack([white.sum(axis=0), white.T @ white])

    measured = sum_over_vectors(fit, whitened_products, (len(values) + 1, len(values)), np.float64) / n
    error = np.abs(measured[1:] - np.outer(measured[0], measured[0]) - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, learnt.projection, learnt.explained, float(error))


def whiten_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS,
                   scale: int = SCALE, offset: int = OFFSET) -> tuple[DataFrame, Whitening]:
    """Whiten every vector; returns one row per vector and what was learnt.

    Columns: the id, ``deviation`` (the sum of squares of ``Whitening.deviations``, null
    where it exceeds a long) and ``whitened``, an array of at most ``components`` numbers. Rows
    without a usable vector are dropped, see ``integer_vectors``. Repeated rows are
    whitened each, but learnt from once. Vectors that do not vary have no components; other columns are ignored.
    """
    kind = dict(rows.dtypes)[id_col]
    vectors = integer_vectors(rows, vector_col, scale, offset, keep=(id_col,))
    learnt = learn_whitening(vectors, components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = as_matrix(batch.column(1))
            deviations, white = learnt.deviations(x), learnt.whiten(x)
            fits = (deviations.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            squares = pa.array((deviations ** 2).sum(axis=1), mask=~fits)
            places = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), squares, pa.ListArray.from_arrays(places, white.ravel())],
                                             names=[id_col, "deviation", "whitened"])

    return vectors.select(id_col, "x").mapInArrow(whiten, f"`{id_col}` {kind}, deviation long, whitened array<double>"), learnt


def by_component(whitened: DataFrame, learnt: Whitening, id_col: str = "vec_id") -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance, with what was learnt of the component."""
    if not len(learnt.explained):
        explained = F.array().cast("array<double>")
    else:
        explained = F.array(*[F.lit(float(share)) for share in learnt.explained])
    long = whitened.select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return long.select(id_col, (F.col("place") + 1).alias("component"), F.lit(learnt.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(learnt.identity_error).alias("identity_error"))
