"""Near-duplicate vectors by random-hyperplane hashing and exact cosines.

The signs of a vector's products with random directions are its keys in several
hash tables. Of vectors that share a key, only signs are sent to be compared, in
blocks. A vector itself goes to those blocks alone in which another one's signs
are nearly the same, and there exact cosines decide; a pair counts in the first
table where it meets. Blocks return sums and a few edges per vector, never their
pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmart.llm.components import connected_components
from wellmart.session import materialize

# Least cosine of linked vectors, and the chance to miss a pair just at it.
COSINE, MISSED = 0.95, 1e-5

# Vectors expected under a key, and the most in one side of a block.
EXPECTED, BLOCK = 256, 1024

# Signs that are compared before vectors are, and the chance to miss a pair just at the least cosine by them.
SIGNS, MISSED_BY_SIGNS = 256, 1e-6


def table_shape(rows: int, cosine: float = COSINE) -> tuple[int, int]:
    """Bits of a key and number of tables, so that few unrelated vectors meet and few similar ones never do."""
    bits = min(30, max(4, math.ceil(math.log2(max(rows, 1) / EXPECTED + 1))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def most_flips(signs: int, cosine: float = COSINE) -> int:
    """How many of so many signs may differ between two vectors that are to be compared."""
    differ = math.acos(cosine) / math.pi
    chance = [math.comb(signs, n) * differ ** n * (1 - differ) ** (signs - n) for n in range(signs + 1)]
    return next(n for n in range(signs + 1) if sum(chance[n + 1:]) <= MISSED_BY_SIGNS)


def unit_vector(values: list | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it is null, zero or not finite throughout."""
    if not values or any(v is None for v in values):
        return None
    vector = np.array(values, np.float64)
    # Scaled first, so that squares neither overflow nor vanish.
    top = np.abs(vector).max()
    if not np.isfinite(top) or top == 0:
        return None
    vector /= top
    return vector / math.sqrt(vector @ vector)


def hash_vectors(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """Unit vectors as bytes with their keys, and all keys' signs as bytes; invalid ones have none."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions, powers = {}, 1 << np.arange(bits)
        for batch in batches:
            units, keys, signs = [unit_vector(v) for v in batch.column(1).to_pylist()], [], []
            for unit in units:
                if unit is None:
                    keys.append(None)
                    signs.append(None)
                    continue
                if len(unit) not in directions:
                    directions[len(unit)] = np.random.default_rng(len(unit)).standard_normal((tables * bits, len(unit)))
                positive = directions[len(unit)] @ unit > 0
                keys.append((positive.reshape(tables, bits) @ powers).astype(np.int32))
                signs.append(np.packbits(positive).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([None if u is None else u.tobytes() for u in units], pa.binary()),
                                              pa.array(keys, pa.list_(pa.int32())), pa.array(signs, pa.binary())], names=["vec_id", "unit", "keys", "signs"])

    return vectors.mapInArrow(sign, f"vec_id {dict(vectors.dtypes)['vec_id']}, unit binary, keys array<int>, signs binary")


def similar_signs(rows: pa.Table, bits: int, flips: int) -> np.ndarray:
    """Which vectors of a block have nearly the same signs, and no key in common in an earlier table."""
    node, side, table = rows.column("node").to_numpy(), rows.column("side").to_numpy(), rows.column("table")[0].as_py()
    packed = np.frombuffer(b"".join(rows.column("signs").to_pylist()), np.uint8).reshape(len(node), -1)
    signs = np.unpackbits(packed, axis=1)
    compared = signs[:, :SIGNS].astype(np.float32) * 2 - 1
    similar = (compared @ compared.T >= compared.shape[1] - 2 * flips) & (node[:, None] != node)
    if rows.column("one")[0].as_py() != rows.column("two")[0].as_py():
        similar &= side[:, None] != side
    a, b = np.nonzero(similar)
    keys = signs[:, :table * bits].reshape(len(node), table, bits) @ (1 << np.arange(bits))
    for earlier in range(table):
        new = keys[a, earlier] != keys[b, earlier]
        similar[a[~new], b[~new]] = False
        a, b = a[new], b[new]
    return similar


def blocks_with_candidates(entries: DataFrame, bits: int, flips: int) -> DataFrame:
    """The entries whose vectors have to be compared in their block, without signs."""
    def find(rows: pa.Table) -> pa.Table:
        return rows.filter(pa.array(similar_signs(rows, bits, flips).any(axis=1))).select(["node", "table", "key", "side", "one", "two"])

    return entries.groupBy("table", "key", "one", "two").applyInArrow(find, "node long, table int, key int, side int, one int, two int")


def compare_blocks(entries: DataFrame, cosine: float, bits: int, flips: int) -> DataFrame:
    """Per vector and block: vectors linked, and the smallest node reached inside the block."""
    def compare(rows: pa.Table) -> pa.Table:
        units, node = rows.column("unit").to_pylist(), rows.column("node").to_numpy()
        width = np.array([len(u) for u in units])
        links = similar_signs(rows, bits, flips) & (width[:, None] == width)
        for size in np.unique(width):
            same = np.flatnonzero(width == size)
            vectors = np.array([np.frombuffer(units[i], np.float64) for i in same])
            links[np.ix_(same, same)] &= vectors @ vectors.T >= cosine
        linked = np.flatnonzero(links.any(axis=1))
        links, ids, weight = links[np.ix_(linked, linked)], node[linked], rows.column("copies").to_numpy()[linked]
        label = ids.copy()
        while len(linked):
            lower = np.minimum(label, np.where(links, label, np.iinfo(np.int64).max).min(axis=1))
            if (lower == label).all():
                break
            label = lower
        return pa.table([pa.array(ids, pa.int64()), pa.array(links @ weight if len(linked) else [], pa.int64()), pa.array(label, pa.int64())],
                        names=["node", "links", "label"])

    return entries.groupBy("table", "key", "one", "two").applyInArrow(compare, "node long, links long, label long")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Group vectors linked by a cosine of at least ``cosine``; one row per vector.

    Returns vec_id, n_links (other rows linked directly), component_id (the smallest
    id reachable) and kept. Null and zero vectors and those with null or non-finite
    components are linked with nothing, nor are vectors of different lengths. Equal
    vectors are compared once and counted as often as they occur. Rows that repeat
    an id count as rows of their own; other columns are ignored; an empty input
    gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
    bits, tables = table_shape(rows.count(), cosine)
    flips = most_flips(min(SIGNS, bits * tables), cosine)
    # Two hashes tell distinct vectors apart; the first one names them.
    names = [F.when(F.col("unit").isNotNull(), h).alias(n) for n, h in (("node", F.xxhash64("unit")), ("check", F.xxhash64(F.lit(1), "unit")))]
    hashed = materialize(hash_vectors(rows, bits, tables).select("*", *names), "hashed-vectors")
    # The smallest id stands for all equal vectors.
    distinct = materialize(hashed.where("unit IS NOT NULL").groupBy("node", "check").agg(
        F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("unit", "keys", "signs"))), "distinct-vectors")
    # A table needs the signs that are compared and those of the tables before it.
    needed = F.greatest(F.lit(SIGNS // 8), F.ceil(F.col("table") * bits / 8)).cast("int")
    spread = distinct.select("node", "signs", F.posexplode("keys").alias("table", "key")).withColumn("signs", F.substring("signs", F.lit(1), needed))
    large = spread.groupBy("table", "key").count().where(F.col("count") > BLOCK).select("table", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    # A large group becomes a triangle of blocks, each of two parts.
    entries = (spread.join(materialize(large, "large-groups"), ["table", "key"], "left")
               .withColumn("parts", F.coalesce("parts", F.lit(1)))
               .withColumn("side", F.pmod(F.col("node"), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("node", "signs", "table", "key", "side", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two")))
    near = materialize(blocks_with_candidates(entries, bits, flips), "vector-candidates")
    compared = materialize(compare_blocks(near.join(distinct.select("node", "unit", "copies", "signs"), "node"), cosine, bits, flips), "vector-links")
    links = compared.groupBy(F.col("node").alias("l")).agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("node").alias("a"), F.col("label").alias("b")))
    placed = (distinct.select(F.col("node").alias("n"), "check", "least", "copies").join(links, F.col("n") == F.col("l"), "left")
              .join(components, F.col("n") == F.col("node"), "left")
              .select("n", "check", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "n").alias("c")))
    placed = materialize(placed, "placed-vectors")
    smallest = placed.groupBy(F.col("c").alias("of")).agg(F.min("least").alias("component_id"))
    found = placed.join(smallest, F.col("c") == F.col("of")).select(F.col("n").alias("node"), "check", "n_links", "component_id")
    return (hashed.select("vec_id", "node", "check").join(found, ["node", "check"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
