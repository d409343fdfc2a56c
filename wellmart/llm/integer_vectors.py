"""Vectors as whole numbers, and sums over all of them that are the same in any partitioning."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmart.session import materialize

# By default larger numbers count as this one, so that a double holds every number exactly.
LARGEST = 2 ** 52


def integer_vectors(rows: DataFrame, vector_col: str, scale: int, offset: int = 0, keep: tuple[str, ...] = (),
                    largest: int = LARGEST) -> DataFrame:
    """Each vector as whole numbers ``x`` = floor(``scale`` * entry) + ``offset``, after the columns in ``keep``.

    Rows without a vector, with an empty one, or with a null or non-finite entry are
    dropped. So are vectors that are not as long as most are (of equally common
    lengths, the longest counts). Numbers beyond ``largest`` count as that. Repeated rows stay. The result is a stored table.
    """
    vector = F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e.cast("double")) < float("inf")))

    def whole(entry):
        scaled = F.floor(F.greatest(F.least(entry.cast("double") * scale, F.lit(float(largest))), F.lit(float(-largest))))
        return scaled + F.lit(offset).cast("bigint")

    kept = rows.where(finite & (F.size(vector) > 0)).select(*[F.col(f"`{c}`") for c in keep], F.transform(vector, whole).alias("x"))
    stored = materialize(kept, "integer-vectors")
    lengths = stored.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(2).collect()
    return stored.where(F.size("x") == lengths[0].length) if len(lengths) > 1 else stored


def as_matrix(column: pa.Array) -> np.ndarray:
    """A batch of equally long vectors as a matrix with one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sum_over_vectors(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """The sum of ``part(matrix)`` over all batches of the column ``x``.

    Every partition adds up its own batches and sends one array of ``shape``, which
    does not grow with the number of vectors; the arrays are added up on the executors.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            if batch.num_rows:
                total += part(as_matrix(batch.column(0)))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], names=["place", "amount"])

    kind = "double" if np.issubdtype(dtype, np.floating) else "long"
    sums = vectors.select("x").mapInArrow(add_up, f"place long, amount {kind}").groupBy("place").agg(F.sum("amount").alias("amount"))
    total = np.zeros(shape, dtype)
    for row in sums.collect():
        total.flat[row.place] = row.amount
    return total
