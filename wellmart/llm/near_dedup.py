"""Near-duplicate texts by a multi-index Hamming join of minhash signatures.

A text's signature is a row of short minhash values. Signatures are split into
chunks of ``CHUNK`` values. If two signatures differ in fewer than twice as many
values as there are chunks, some chunk differs in one value at most; so each chunk
is indexed once for every value that may be wrong. What meets in the index is
compared on the full shingle sets. In each group of candidates a hub is compared
with all members first; only texts that this leaves in different components are
compared one by one. Where many texts meet under one key, blocks of them are
compared in memory, so a large group of copies never becomes a table of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellmart.llm.components import connected_components
from wellmart.llm.document_keys import document_key, with_keys
from wellmart.llm.words import word_hashes
from wellmart.session import materialize

# Words in a shingle, and the least similarity of linked texts in hundredths.
SHINGLE, SIMILARITY = 5, 75

# Minhash values that are indexed, bits of each, and values in a chunk. Texts of similarity 0.75
# share no key in about 1.5 of a million pairs; more similar texts miss each other less often.
VALUES, BITS, CHUNK = 40, 16, 4

# Bits of the signature, one from each of as many minhash values, and how many may differ. Texts of
# similarity 0.75 differ in 32 of 256 bits on average, and in more than 57 about once in a million pairs.
SIGNATURE, FAR = 256, 57

# Bytes kept of each 64-bit shingle hash when sets are compared.
HASH_BYTES = 6

# Rounds in which texts are compared with hubs only, hubs per text and round, and texts compared with one hub in one task.
HUB_ROUNDS, HUBS, MEMBERS = 1, 4, 64

# Texts under one key from which on they are compared in blocks, and bytes of packed sets in a block.
MANY, BLOCK_BYTES = 48, 400_000

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 2**31, SIGNATURE, np.uint32) * np.uint32(2) + np.uint32(1)
MIXERS = _random.integers(0, 2**63, max(SHINGLE, CHUNK) + 3, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * MIXERS[-1]
    return (values ^ (values >> np.uint64(29))) * MIXERS[-2]


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k:len(words) - width + 1 + k] * MIXERS[k]
    total = np.sort(mix(total))
    return total[np.r_[True, total[1:] != total[:-1]]]


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the set, with its bits spread, as those of large sets are all small."""
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(SIGNATURE, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[None, at:at + 512] * FACTORS[:, None]).min(axis=1), out=least)
    return mix(least.astype(np.uint64))


def signature_of(least: np.ndarray) -> np.ndarray:
    """One bit of each minhash value, as 64-bit integers."""
    return np.packbits((least >> np.uint64(40) & np.uint64(1)).astype(np.uint8)).view(np.int64)


def index_keys(least: np.ndarray) -> np.ndarray:
    """Keys under which a text is indexed: each chunk of values without each of its values."""
    chunks = (least[:VALUES] >> np.uint64(64 - BITS)).reshape(-1, CHUNK) + np.uint64(1)
    parts = chunks * MIXERS[:CHUNK]
    keys = parts.sum(axis=1, dtype=np.uint64)[:, None] - parts
    places = np.arange(keys.size, dtype=np.uint64).reshape(keys.shape)
    return mix(keys + places * MIXERS[-3]).ravel().view(np.int64)


def node_of(shingles: np.ndarray) -> int | None:
    """A 64-bit digest by which equal sets are one node; None for an empty set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None


def pack_set(shingles: np.ndarray) -> bytes:
    """The leading ``HASH_BYTES`` bytes of each hash."""
    return shingles.view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES:].tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    out[:, 8 - HASH_BYTES:] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return out.view(np.uint64).ravel()


def sketch_texts(docs: DataFrame) -> DataFrame:
    """Per document: number of shingles, the node of its set (null if empty), signature and index keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingle_set(text) for text in part.column(1).to_pylist()]
                least = [minhashes(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(node_of, sets), pa.int64()),
                     pa.array([None if v is None else signature_of(v) for v in least], pa.list_(pa.int64())),
                     pa.array([None if v is None else index_keys(v) for v in least], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "node", "signature", "keys"])

    return docs.mapInArrow(sketch, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, node long, signature array<long>, keys array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle sets of the documents in ``wanted`` (of_id)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                sets = [shingle_set(text) for text in batch.column(0).slice(at, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(map(node_of, sets), pa.int64()), pa.array(map(pack_set, sets), pa.binary())],
                                                 names=["node", "shingles"])

    return docs.join(wanted, F.col("doc_id") == F.col("of_id"), "left_semi").select("text").mapInArrow(build, "node long, shingles binary")


def differing_bits(one: str, two: str) -> Column:
    """Hamming distance of two signature columns."""
    return sum((F.bit_count(F.col(one)[i].bitwiseXOR(F.col(two)[i])) for i in range(1, SIGNATURE // 64)),
               F.bit_count(F.col(one)[0].bitwiseXOR(F.col(two)[0])))


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough.

    Pairs meet by their first text, at most about ``MEMBERS`` in a task, so its
    set is sent once per group and not once per pair.
    """
    pairs = materialize(pairs, "candidate-pairs")
    groups = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).cast("int").alias("parts"))
    members = (pairs.join(groups.withColumnRenamed("a", "hub"), F.col("a") == F.col("hub"))
               .withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int"))
               .join(sets, F.col("b") == F.col("node")).select("hub", "part", "b", "shingles"))
    hubs = (groups.join(sets, F.col("a") == F.col("node"))
            .select(F.col("a").alias("of"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("of_part"), F.col("shingles").alias("own")))

    def compare(members: pa.Table, hub: pa.Table) -> pa.Table:
        found: tuple[list, list] = ([], [])
        if hub.num_rows:
            own = unpack_set(hub.column("own")[0].as_py())
            for a, b, shingles in zip(*(members.column(c).to_pylist() for c in ("hub", "b", "shingles"))):
                other = unpack_set(shingles)
                common = len(np.intersect1d(own, other, assume_unique=True))
                if 100 * common >= similarity * (len(own) + len(other) - common):
                    found[0].append(a)
                    found[1].append(b)
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["a", "b"])

    return members.groupBy("hub", "part").cogroup(hubs.groupBy("of", "of_part")).applyInArrow(compare, "a long, b long")


def link_texts(docs: DataFrame, sketches: DataFrame, similarity: int = SIMILARITY) -> DataFrame | None:
    """Components of similar texts as (node, component), or None if nothing is similar."""
    nodes = sketches.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("keys").alias("keys"))
    nodes = materialize(nodes, "texts")
    entries = nodes.select("node", "signature", F.explode("keys").alias("key"))
    shared = (entries.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select(F.col("key").alias("of_key")))
    met = materialize(entries.join(shared, F.col("key") == F.col("of_key")).select("key", "node", "signature"), "met")
    # Texts without any close signature under a key need no comparison there.
    mates = met.select(F.col("key").alias("k"), F.col("node").alias("n"), F.col("signature").alias("s"))
    is_close = (F.col("key") == F.col("k")) & (F.col("node") != F.col("n")) & (differing_bits("signature", "s") <= FAR)
    close = materialize(met.join(mates, is_close, "left_semi"), "close")
    wanted = nodes.join(close.select(F.col("node").alias("n")).distinct(), F.col("node") == F.col("n"), "left_semi")
    sets = materialize(full_sets(docs, wanted.select(F.col("doc_id").alias("of_id"))), "shingle-sets")
    components = None
    for turn in range(HUB_ROUNDS + 1):
        placed = close.withColumn("component", F.col("node"))
        if components is not None:
            found = components.select(F.col("node").alias("n"), F.col("component").alias("c"))
            placed = close.join(found, F.col("node") == F.col("n"), "left").select("key", "node", "signature", F.coalesce("c", "node").alias("component"))
        placed = materialize(placed, "placed")
        if turn < HUB_ROUNDS:
            new = similar_pairs(hub_pairs(placed, turn), sets, similarity)
        else:
            keys = materialize(shared_keys(placed), "shared-keys")
            new = (similar_pairs(remaining_pairs(placed, keys.where(F.col("texts") < MANY)), sets, similarity)
                   .union(similar_in_blocks(placed, keys.where(F.col("texts") >= MANY), sets, similarity)))
        new = materialize(new, "links")
        if not new.isEmpty():
            components = connected_components(new if components is None else new.union(components))
    return components


def mixed_keys(placed: DataFrame, turn: int) -> DataFrame:
    """Keys under which texts of several components meet, each with one text as its hub."""
    order = F.struct(F.xxhash64("node", "key", F.lit(turn)).alias("order"), "node", "component", "signature")
    return (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(order).alias("hub"))
            .where("low < high").select(F.col("key").alias("of_key"), F.col("hub.node").alias("hub"), F.col("hub.component").alias("hub_component"),
                                        F.col("hub.signature").alias("hub_signature")))


def hub_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """Each text with the ``HUBS`` closest hubs of its keys, as (a, b); what they leave apart is compared later."""
    distance = differing_bits("signature", "hub_signature")
    met = placed.join(mixed_keys(placed, turn), (F.col("key") == F.col("of_key")) & (F.col("component") != F.col("hub_component")) & (distance <= FAR))
    # A text has as many hubs as keys at most.
    nearest = met.groupBy("node").agg(F.slice(F.sort_array(F.collect_set(F.struct(distance.alias("distance"), "hub"))), 1, HUBS).alias("hubs"))
    return nearest.select(F.explode("hubs.hub").alias("a"), F.col("node").alias("b"))


def shared_keys(placed: DataFrame) -> DataFrame:
    """Keys under which texts of several components meet, with their number of texts and largest component."""
    counts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy(F.col("key").alias("of_key"))
            .agg(F.sum("n").alias("texts"), F.count(F.lit(1)).alias("components"), F.max(F.struct("n", "component")).alias("top"))
            .where("components > 1").select("of_key", "texts", F.col("top.component").alias("largest")))


def remaining_pairs(placed: DataFrame, keys: DataFrame) -> DataFrame:
    """All pairs (a, b) of close signatures that meet under one of the keys but are in different components."""
    one = placed.join(keys, F.col("key") == F.col("of_key"), "left_semi").select("key", F.col("node").alias("a"), F.col("component").alias("ca"), F.col("signature").alias("sa"))
    two = placed.select(F.col("key").alias("k"), F.col("node").alias("b"), F.col("component").alias("cb"), F.col("signature").alias("sb"))
    return one.join(two, (F.col("key") == F.col("k")) & (F.col("ca") < F.col("cb")) & (differing_bits("sa", "sb") <= FAR)).select("a", "b").distinct()


def common_counts(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    values = np.intersect1d(np.concatenate(left), np.concatenate(right))
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(values), width):
        part = values[at:at + width]
        held = []
        for sets in (left, right):
            table = np.zeros((len(sets), len(part)), np.float32)
            for row, own in zip(table, sets):
                near = own[np.searchsorted(own, part[0]):np.searchsorted(own, part[-1], "right")]
                places = np.searchsorted(part, near)
                row[places[part[places] == near]] = 1
            held.append(table)
        common += held[0] @ held[1].T
    return common.astype(np.int64)


def similar_in_blocks(placed: DataFrame, keys: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Links (a, b) between the components that meet under the keys, found by comparing blocks of texts.

    Texts outside a key's largest component are compared with all texts of the
    key. Both sides are dealt to blocks of about ``BLOCK_BYTES``, so the work on one
    key is spread over many tasks; only links leave a task.
    """
    met = (placed.select("key", "node", "component").join(keys, F.col("key") == F.col("of_key"))
           .join(sets.select(F.col("node").alias("n"), "shingles"), F.col("node") == F.col("n"))
           .select("key", "node", "component", (F.col("component") != F.col("largest")).alias("apart"), "shingles"))
    met = materialize(met, "crowded")
    size = F.octet_length("shingles")
    blocks = (met.groupBy(F.col("key").alias("of_key"))
              .agg(F.ceil(F.sum(F.when(F.col("apart"), size)) / BLOCK_BYTES).cast("int").alias("lefts"), F.ceil(F.sum(size) / BLOCK_BYTES).cast("int").alias("rights")))
    dealt = met.join(blocks, F.col("key") == F.col("of_key"))

    def side(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("node"), F.col(own_count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_count) - 1)))
                .select("key", "left", "right", F.lit(own == "left").alias("is_left"), "node", "component", "shingles"))

    def compare(block: pa.Table) -> pa.Table:
        is_left = block.column("is_left").to_numpy()
        if is_left.all() or not is_left.any():
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        own = [unpack_set(packed) for packed in block.column("shingles").to_pylist()]
        node, component, size = block.column("node").to_numpy(), block.column("component").to_numpy(), np.array([len(s) for s in own])
        one, two = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        common = common_counts([own[i] for i in one], [own[i] for i in two])
        linked = 100 * common >= similarity * (size[one][:, None] + size[two] - common)
        at, to = np.nonzero(linked & (component[one][:, None] != component[two]))
        return pa.table({"a": node[one[at]], "b": node[two[to]]})

    both = side(dealt.where("apart"), "left", "lefts", "right", "rights").union(side(dealt, "right", "rights", "left", "lefts"))
    # Without this, all blocks of a key would stay where the joins on the key have put them.
    return both.repartition("key", "left", "right").groupBy("key", "left", "right").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """Group texts linked by similar shingle sets; one row per document.

    Returns doc_id, n_shingles, component_id (the smallest id reachable over links)
    and kept. Texts without words are linked with nothing, rows of equal sets always
    with each other. Rows that repeat an id have results of their own. Other
    columns are ignored; an empty input gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = materialize(sketch_texts(rows), "sketches")
    components = link_texts(rows, sketches, similarity)
    own = sketches.select("doc_id", "n_shingles", F.col("node").alias("n"))
    if components is None:
        placed = own.withColumn("c", F.col("n"))
    else:
        placed = own.join(components, F.col("n") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "n").alias("c"))
    placed = materialize(placed.select("doc_id", "n_shingles", "c"), "grouped")
    least = placed.where("c IS NOT NULL").groupBy(F.col("c").alias("of")).agg(F.min("doc_id").alias("least"))
    return (placed.join(least, F.col("c") == F.col("of"), "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def keep_one_of_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Documents without words stay, as they are like nothing. Of rows with the same id
    and text one stays, whatever else they hold. An empty input gives an empty result.
    """
    keyed = docs.select(document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    kept = near_duplicates(keyed, "key", "text").where("kept").groupBy(F.col("doc_id").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    kept = materialize(kept, "kept")
    once, repeated = with_keys(docs, kept.where("rows = 1"), id_col, text_col), kept.where("rows > 1")
    if repeated.isEmpty():
        return once
    return once.unionByName(with_keys(docs, repeated, id_col, text_col).dropDuplicates([id_col, text_col]))
