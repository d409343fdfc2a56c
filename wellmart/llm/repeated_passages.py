"""Removing passages that occur more than once, by suffix arrays.

Every window of ``LENGTH`` bytes has an anchor, the smallest hash of a short gram
inside it. Equal windows have equal anchors, so only stretches of text whose
anchor occurs again can repeat. Stretches that are equal as a whole need no text.
The others go into shards by their anchor, and each shard's suffix array and
common prefixes tell which of its windows repeat. An anchor with very many
different stretches is divided over shards; the distinct windows of those shards,
in sorted runs, are then merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmart.session import materialize

# Bytes of a window that must occur twice, and of the grams that anchor it.
LENGTH, GRAM = 200, 48

# Windows of one document looked at together; they fit into the low bits of an anchor's place.
SEGMENT, PLACE_BITS = 4_000_000, 23

# Different stretches of one anchor in one shard, and stretches in a shard.
PER_ANCHOR, PER_SHARD = 4096, 12_000

# A key that holds at least one row in this many is common, so there are at most as many common keys.
COMMON = 1000

# Windows merged in one group, on average.
PER_MERGE = 500_000

# Never part of UTF-8 text, so nothing repeats across it.
SEPARATOR = b"\xff"

ODD = np.random.default_rng(20240701).integers(0, 2**63, 32, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * ODD[30]
    return (values ^ (values >> np.uint64(30))) * ODD[31]


def eight_bytes(data: np.ndarray, order: str = "<u8") -> np.ndarray:
    """The eight bytes from every position as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    out = np.empty(len(data) + 8, np.uint64)
    for shift in range(8):
        part = padded[shift:shift + (len(data) + 8 - shift) // 8 * 8].view(order)
        out[shift::8][:len(part)] = part
    return out[:len(data)]


def window_hashes(packed: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Hashes of the windows at ``starts``; ``length`` is a multiple of 8."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(length // 8):
        # Two odd factors by turns keep words from trading places.
        total = (total ^ packed[starts + 8 * k]) * ODD[k % 29]
        total ^= total >> np.uint64(29)
    return mix(total)


def anchored_stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: anchor, digest of the run's text, first start, number of windows."""
    windows = len(data) - LENGTH + 1
    if windows <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    packed, grams, span = eight_bytes(data), len(data) - GRAM + 1, LENGTH - GRAM + 1
    values = mix(sum((packed[8 * k:grams + 8 * k] * ODD[k] for k in range(1, GRAM // 8)), packed[:grams] * ODD[0]))
    low = np.uint64((1 << PLACE_BITS) - 1)
    keyed = np.full(-(-grams // span) * span, 2**64 - 1, np.uint64)
    keyed[:grams] = (values & ~low) | np.arange(grams, dtype=np.uint64)
    # The least value of each span, from running minima of blocks in both directions.
    blocks = keyed.reshape(-1, span)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(backward[:windows], forward[span - 1:span - 1 + windows]) & low).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    count = np.diff(np.r_[starts, windows])
    digest = mix(window_hashes(packed, starts) * ODD[3] + window_hashes(packed, starts + count - 1) * ODD[4] + count.astype(np.uint64))
    return values[place[starts]].view(np.int64), digest.view(np.int64), starts, count


def find_stretches(docs: DataFrame) -> DataFrame:
    """All anchored stretches of all documents."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows, columns = batch.slice(at, 256), [], []
                for row, text in enumerate(part.column(2).to_pylist()):
                    data = np.frombuffer((text or "").encode(), np.uint8)
                    for start in range(0, max(len(data) - LENGTH + 1, 0), SEGMENT):
                        anchor, digest, first, count = anchored_stretches(data[start:start + SEGMENT + LENGTH - 1])
                        rows.append(np.full(len(anchor), row))
                        columns.append((anchor, digest, first + start, count))
                if rows:
                    row = pa.array(np.concatenate(rows))
                    yield pa.RecordBatch.from_arrays([part.column(0).take(row), part.column(1).take(row), *(pa.array(np.concatenate(c)) for c in zip(*columns))],
                                                     names=["doc_id", "text_key", "anchor", "digest", "start", "windows"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        find, f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, anchor long, digest long, start long, windows long")


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that start there, by Larsson and Sadakane's refinement.

    Positions are first sorted by eight bytes. Then only groups that still tie are
    sorted again, by the rank of what follows, which doubles the depth.
    """
    n = len(data)
    first = eight_bytes(data, ">u8")
    order = np.argsort(first, kind="stable")
    heads = np.r_[True, first[order][1:] != first[order][:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    known = 8
    while len(tied := np.flatnonzero(~(heads & np.r_[heads[1:], True]))):
        positions = order[tied]
        follow = positions + known
        key = rank[positions] * (n + 1) + np.where(follow < n, rank[np.minimum(follow, n - 1)] + 1, 0)
        again = np.argsort(key, kind="stable")
        positions, key = positions[again], key[again]
        order[tied], heads[tied] = positions, np.r_[True, key[1:] != key[:-1]]
        rank[positions] = np.maximum.accumulate(np.where(heads[tied], tied, 0))
        known *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Common prefix, up to ``depth``, of each window with the suffix before it in order; 0 elsewhere.

    Kasai's rule, for all stretches at once: one position further, the common
    prefix is shorter by at most one.
    """
    n = len(data)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    prefix, common = np.zeros(n + 1, np.int64), np.zeros(len(starts), np.int64)
    padded = np.r_[data, np.zeros(depth + 1, np.uint8)]
    for offset in range(int(counts.max(initial=0))):
        lanes = np.flatnonzero(counts > offset)
        here = starts[lanes] + offset
        before = order[np.maximum(place[here] - 1, 0)]
        length = np.where(place[here] > 0, np.maximum(common[lanes] - 1, 0), 0)
        growing = np.flatnonzero(place[here] > 0)
        while len(growing):
            size = length[growing]
            equal = (size < depth) & (before[growing] + size < n) & (padded[here[growing] + size] == padded[before[growing] + size])
            growing = growing[equal]
            length[growing] += 1
        common[lanes] = length
        prefix[place[here]] = length
    return prefix


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return edges[::2], edges[1::2]


FOUND = "doc_id {id}, text_key long, start long, end long, window long, shard int"


def repeats_in_shards(stretches: DataFrame, kind: str) -> DataFrame:
    """Windows that repeat within a shard, as spans; of divided anchors also all distinct windows, with hashes.

    ``stretches`` has shard, doc_id, text_key, start, windows, divided and bytes.
    """
    def search(rows: pa.Table) -> pa.Table:
        texts = rows.column("bytes").to_pylist()
        data = np.frombuffer(SEPARATOR.join(texts) + SEPARATOR, np.uint8)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        counts, first, divided = (rows.column(c).to_numpy() for c in ("windows", "start", "divided"))
        order = suffix_array(data)
        prefix = common_prefixes(data, order, starts, counts)
        repeats, leads = np.zeros(len(data), bool), np.zeros(len(data), bool)
        repeats[order] = (prefix[:-1] >= LENGTH) | (prefix[1:] >= LENGTH)
        leads[order] = prefix[:-1] < LENGTH
        packed, shard = eight_bytes(data), rows.column("shard")[0].as_py()
        row, start, end, window = [], [], [], []
        for i, (at, count) in enumerate(zip(starts, counts)):
            begin, stop = runs_of(repeats[at:at + count])
            row += [i] * len(begin)
            start += (begin + first[i]).tolist()
            end += (stop - 1 + LENGTH + first[i]).tolist()
            window += [None] * len(begin)
            if divided[i]:
                own = np.flatnonzero(leads[at:at + count])
                row += [i] * len(own)
                start += (own + first[i]).tolist()
                end += (own + LENGTH + first[i]).tolist()
                window += window_hashes(packed, own + at).view(np.int64).tolist()
        row = pa.array(row, pa.int64())
        return pa.table([rows.column("doc_id").take(row), rows.column("text_key").take(row), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
                         pa.array(window, pa.int64()), pa.array([shard] * len(row), pa.int32())],
                        names=["doc_id", "text_key", "start", "end", "window", "shard"])

    return stretches.groupBy("shard").applyInArrow(search, FOUND.format(id=kind))


def merge_shards(windows: DataFrame, kind: str) -> DataFrame:
    """Spans of windows that occur in several shards: each shard's sorted run is looked up in the merged others."""
    def merge(rows: pa.Table) -> pa.Table:
        window, shard = rows.column("window").to_numpy(), rows.column("shard").to_numpy()
        everything = np.sort(window)
        seen = np.searchsorted(everything, window, "right") - np.searchsorted(everything, window, "left")
        own = np.zeros(len(window), np.int64)
        for one in np.unique(shard):
            mine = np.flatnonzero(shard == one)
            run = np.sort(window[mine])
            own[mine] = np.searchsorted(run, window[mine], "right") - np.searchsorted(run, window[mine], "left")
        return rows.filter(pa.array(seen > own))

    groups = max(1, -(-windows.count() // PER_MERGE))
    return windows.groupBy(F.pmod(F.shiftright("window", 20), F.lit(groups))).applyInArrow(merge, FOUND.format(id=kind))


def rows_with_keys(rows: DataFrame, keys: DataFrame, names: list[str], count: str) -> DataFrame:
    """Rows whose key is in ``keys``, with its other columns; ``count`` tells how many rows hold a key.

    The few common keys are sent to the rows, so the rows of none of them meet in one task.
    """
    common = F.col(count) * COMMON >= rows.count()
    few = F.broadcast(keys.where(common))
    return rows.join(few, names).unionByName(rows.join(few.select(*names), names, "left_anti").join(keys.where(~common), names))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (doc_id, text_key, start, end) that together cover every repeated window."""
    kind = dict(docs.dtypes)["doc_id"]
    stretches = materialize(find_stretches(docs), "stretches")
    anchors = materialize(stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "anchors")
    again = materialize(rows_with_keys(stretches, anchors, ["anchor"], "n").drop("n"), "repeated-anchors")
    texts = again.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("at"))
    texts = materialize(texts, "distinct-stretches")
    copied = (rows_with_keys(again, texts.where("copies > 1").select("anchor", "digest", "copies"), ["anchor", "digest"], "copies")
              .select("doc_id", "text_key", "start", (F.col("start") + F.col("windows") - 1 + LENGTH).alias("end")))
    different = materialize(texts.groupBy("anchor").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "open-anchors")
    parts = F.ceil(F.col("texts") / PER_ANCHOR)
    open_ones = materialize(rows_with_keys(texts, different, ["anchor"], "texts").select(
        "at.*", (parts > 1).alias("divided"), F.xxhash64("anchor", F.pmod("digest", parts)).alias("place")), "open-stretches")
    shards = max(1, -(-open_ones.count() // PER_SHARD))
    wanted = (open_ones.groupBy(F.col("doc_id").alias("i"), F.col("text_key").alias("k"))
              .agg(F.collect_list(F.struct("start", "windows", "divided", F.pmod("place", F.lit(shards)).cast("int").alias("shard"))).alias("cuts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part, rows = batch.slice(at, 128), []
                for row, (text, cuts) in enumerate(zip(part.column(2).to_pylist(), part.column(3).to_pylist())):
                    data = text.encode()
                    rows += [(row, c["shard"], c["start"], c["windows"], c["divided"], data[c["start"]:c["start"] + c["windows"] - 1 + LENGTH]) for c in cuts]
                row, *columns = zip(*rows)
                row, kinds = pa.array(row), (pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0).take(row), part.column(1).take(row), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                                                 names=["doc_id", "text_key", "shard", "start", "windows", "divided", "bytes"])

    pieces = (docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("k"))).select("doc_id", "text_key", "text", "cuts")
              .mapInArrow(cut, f"doc_id {kind}, text_key long, shard int, start long, windows long, divided boolean, bytes binary"))
    found = materialize(repeats_in_shards(pieces, kind), "shard-repeats")
    merged = merge_shards(found.where("window IS NOT NULL"), kind)
    spans = ["doc_id", "text_key", "start", "end"]
    return copied.union(found.where("window IS NULL").select(*spans)).union(merged.select(*spans))


def covered(spans: list[dict]) -> list[tuple[int, int]]:
    """Disjoint, non-adjacent spans that cover the same bytes."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by ``LENGTH`` bytes that also start anywhere else; one row per document.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256 of the remaining
    bytes. Texts are UTF-8 bytes, a null text is empty, and matches never cross
    documents. Rows that repeat id and text repeat each other and lose all such
    bytes. Other columns are ignored; an empty input gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    spans = (repeated_spans(rows).distinct().groupBy(F.col("doc_id").alias("i"), F.col("text_key").alias("k"))
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    spans = materialize(spans, "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, out = batch.slice(at, 256), []
                for text, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    data, place, digest = text.encode(), 0, hashlib.sha256()
                    gone = covered(found or [])
                    for start, end in gone:
                        digest.update(data[place:start])
                        place = end
                    digest.update(data[place:])
                    out.append((len(data), sum(e - s for s, e in gone), len(gone), digest.hexdigest()))
                columns = list(zip(*out)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (rows.join(spans, F.col("doc_id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("k")), "left").select("doc_id", "text", "spans")
            .mapInArrow(remove, f"doc_id {dict(rows.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
