"""Compressing vectors to one byte per part, with codebooks searched by bitmasks.

Each part of a vector is replaced by the number of the nearest entry of that part's
codebook. The search slices the codebook along every dimension: coordinates are
sorted, and beside each stands a mask of all entries up to it. The entries within a
radius along one dimension are then the difference of two masks, and those within
it along all dimensions the masks' intersection. Only these candidates are
compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmart.llm.integer_vectors import as_matrix, integer_vectors, sum_over_vectors
from wellmart.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024

# Rows compared at a time.
BLOCK = 1024

# Larger numbers count as this one, so that squared distances fit a long.
LARGEST = 2 ** 24


class SlicedCodebook:
    """Exact nearest entries of one part's codebook, whole numbers with one row per entry."""

    def __init__(self, entries: np.ndarray):
        self.entries, count = entries, len(entries)
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.zeros((count, -(-count // 64)), np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count, dtype=np.uint64) % np.uint64(64))
        # Row i holds the entries of the i smallest coordinates.
        nothing = np.zeros((1, bits.shape[1]), np.uint64)
        self.prefixes = [np.vstack([nothing, np.bitwise_or.accumulate(bits[ranked], axis=0)]) for ranked in order.T]

    def within(self, vectors: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, entry) that differ by at most the row's radius along every dimension, in order."""
        masks = None
        for column, coordinates, prefixes in zip(vectors.T, self.sorted.T, self.prefixes):
            first = np.searchsorted(coordinates, column - radius, "left")
            end = np.searchsorted(coordinates, column + radius, "right")
            inside = prefixes[end] ^ prefixes[first]
            masks = inside if masks is None else masks & inside
        return np.nonzero(np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little"))

    def distances(self, vectors: np.ndarray, rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
        apart = vectors[rows] - self.entries[entries]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector its nearest entry by squared distance, the first of equally near ones, and that distance."""
        every = np.arange(len(vectors))
        # The entry with the nearest first coordinate bounds the distance; the search starts at half of that.
        guess = np.argsort(self.entries[:, 0], kind="stable")[np.searchsorted(self.sorted[:, 0], vectors[:, 0]).clip(max=len(self.entries) - 1)]
        best, found = self.distances(vectors, every, guess), np.full(len(vectors), -1)
        radius, open_rows = np.sqrt(best) / 2, every
        while len(open_rows):
            # A little more than the radius, against rounding.
            rows, entries = self.within(vectors[open_rows], np.ceil(radius[open_rows]).astype(np.int64))
            rows = open_rows[rows]
            apart = self.distances(vectors, rows, entries)
            # Candidates come row by row; of the nearest ones, the smallest number counts.
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            if len(starts):
                least = np.minimum.reduceat(apart, starts)
                sizes = np.diff(starts, append=len(rows))
                entries = np.minimum.reduceat(np.where(apart == np.repeat(least, sizes), entries, len(self.entries)), starts)
                rows, apart = rows[starts], least
            found[rows] = np.where(apart <= best[rows], entries, found[rows])
            best[rows] = np.minimum(apart, best[rows])
            # Whatever is nearer than the radius was among the candidates.
            done = np.zeros(len(vectors), bool)
            done[rows] = apart <= np.ceil(radius[rows]) ** 2
            open_rows = open_rows[~done[open_rows]]
            radius[open_rows] = np.sqrt(best[open_rows])
        return found, best


def part_bounds(length: int, parts: int) -> list[tuple[int, int]]:
    """Start and end of each part; equal parts, or as equal as the length allows."""
    ends = [length * (part + 1) // parts for part in range(parts)]
    return list(zip([0, *ends], ends))


def encode(x: np.ndarray, books: list[SlicedCodebook]) -> tuple[np.ndarray, np.ndarray]:
    """Codes (one column per part) and squared distances of all vectors, in blocks."""
    codes, errors = np.zeros((len(x), len(books)), np.int64), np.zeros((len(x), len(books)), np.int64)
    for part, (book, (start, end)) in enumerate(zip(books, part_bounds(x.shape[1], len(books)))):
        for at in range(0, len(x), BLOCK):
            codes[at:at + BLOCK, part], errors[at:at + BLOCK, part] = book.nearest(x[at:at + BLOCK, start:end])
    return codes, errors


def learn_codebooks(vectors: DataFrame, id_col: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part, from the parts of the vectors with the smallest ids on.

    Every round assigns all vectors and replaces each entry by the mean of its
    parts, rounded down; entries without parts stay. Only sums per entry reach the driver.
    """
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), "x").limit(entries).select("x").collect()
    if not first:
        return []
    start = np.array([row.x for row in first], np.int64)
    bounds = part_bounds(start.shape[1], parts)
    books = [start[:, a:b] for a, b in bounds]
    for _ in range(rounds):
        sliced = [SlicedCodebook(book) for book in books]

        def sums(x: np.ndarray) -> np.ndarray:
            # Per part and entry: the sum of its parts, and their number in the last column.
            codes, _ = encode(x, sliced)
            total = np.zeros((parts, len(start), start.shape[1] + 1), np.int64)
            for part, (a, b) in enumerate(bounds):
                np.add.at(total[part, :, :b - a], codes[:, part], x[:, a:b])
                total[part, :, -1] = np.bincount(codes[:, part], minlength=len(start))
            return total

        totals = sum_over_vectors(vectors, sums, (parts, len(start), start.shape[1] + 1), np.int64)
        used = [total[:, -1:] for total in totals]
        books = [np.where(n > 0, total[:, :b - a] // np.maximum(n, 1), book) for total, n, book, (a, b) in zip(totals, used, books, bounds)]
    return books


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Compress every vector to one byte per part; returns one row per vector, and the codebooks.

    Columns: the id, those in ``keep``, ``code`` (binary) and ``error``, the squared
    distance between the vector in steps of 1 / ``scale`` and its entries. At most 256 ``entries``. Rows
    without a usable vector are dropped, see ``integer_vectors``. Repeated rows count each; fewer vectors than entries make smaller
    codebooks; an empty input gives an empty result. Other columns are ignored.
    """
    types = dict(rows.dtypes)
    vectors = integer_vectors(rows, vector_col, scale, keep=(id_col, *keep), largest=LARGEST)
    books = learn_codebooks(vectors, id_col, parts, entries, rounds)
    sliced = [SlicedCodebook(book) for book in books]

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = encode(as_matrix(batch.column(batch.num_columns - 1)), sliced)
                code = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], code, pa.array(errors.sum(axis=1))],
                                                 names=[*batch.schema.names[:-1], "code", "error"])

    schema = ", ".join(f"`{c}` {types[c]}" for c in (id_col, *keep))
    return vectors.mapInArrow(compress, f"{schema}, code binary, error long"), books


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(number) for book in books for number in book.ravel().tolist()).encode()).hexdigest()


def with_group_error(coded: DataFrame, group_col: str) -> DataFrame:
    """Add ``group_error``: the error summed over all rows of the same group; nulls are one group.

    The sums are few beside the rows and are stored first, so that Spark knows their size when it joins them.
    """
    stored = materialize(coded, "codes")
    sums = materialize(stored.groupBy(F.col(group_col).alias("_group")).agg(F.sum("error").alias("group_error")), "group-errors")
    return stored.join(sums, stored[group_col].eqNullSafe(sums["_group"])).drop("_group")
