"""Packing token sequences by a configuration linear program.

Documents become pieces of 1 to ``capacity`` tokens. Only the histogram of piece
lengths, at most ``capacity`` numbers, goes to the driver. There a linear program
over configurations (multisets of lengths that fit into one sequence) is solved
by multiplicative weights, with new configurations priced by a knapsack dynamic
program, and rounded. Every piece then finds its sequence from its rank among
the pieces of its length, so no task ever holds one length as a whole.
"""

from __future__ import annotations

import base64
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellmart.session import materialize

# How the byte-level vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Part of a length's pieces that one round covers at most, and how strongly weights follow coverage.
STEP, RATE = 0.5, 0.3

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long, turn long"
PLACED = "doc_id {id}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level encoding from the text of a rank file: one base64 token and its id per line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens={})


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, and before them what is over."""
    over = tokens % capacity
    return [over] * (over > 0) + [capacity] * (tokens // capacity)


def tokenized_pieces(docs: DataFrame, ranks: bytes, capacity: int, end_id: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece, with its turn among the pieces of its length in its partition."""
    kind = dict(docs.dtypes)[id_col]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, turns = load_encoding(shared.value), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                out = {name: [] for name in ("row", "piece", "start", "length", "ids_crc32", "turn")}
                for row, text in enumerate(part.column(1).to_pylist()):
                    # Texts that spell special tokens are ordinary text.
                    ids = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()), end_id).astype("<u4").tobytes()
                    start = 0
                    for piece, length in enumerate(cut_lengths(len(ids) // 4, capacity)):
                        crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                        for name, value in zip(out, (row, piece, start, length, crc, turns[length])):
                            out[name].append(value)
                        turns[length] += 1
                        start += length
                columns = [part.column(0).take(pa.array(out["row"], pa.int32())), pa.array(out["piece"], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(out[n], pa.int64()) for n in ("start", "length", "ids_crc32", "turn")],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32", "turn"])

    return docs.select(F.col(id_col).alias("doc_id"), text_col).mapInArrow(cut, PIECES.format(id=kind))


def best_fillings(values: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack dynamic program: for every room, the last length of its most valuable filling.

    ``values[l]`` is the value of length l, 0 for lengths that do not occur.
    """
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        with_last = values[1:room + 1] + best[room - 1::-1]
        last[room] = np.argmax(with_last) + 1
        best[room] = with_last[last[room] - 1]
    return last


def fractional_configurations(counts: dict[int, int], capacity: int) -> dict[tuple, float]:
    """Near-optimal use of configurations that covers every length, by multiplicative weights.

    Each round takes the most valuable configuration, for at most ``STEP`` of the
    pieces of any length in it. A length's weight falls by a factor as it gets
    covered and is 0 from then on, so all lengths run out at about the same time.
    """
    lengths = np.array(sorted(counts))
    need = np.array([counts[l] for l in lengths], float)
    covered, used = dict.fromkeys(counts, 0.0), Counter()
    while True:
        share = np.array([covered[l] for l in lengths]) / need
        open_ones = share < 1 - 1e-9
        if not open_ones.any():
            return used
        values = np.zeros(capacity + 1)
        values[lengths] = np.where(open_ones, lengths / capacity * np.exp(-RATE * share), 0)
        last, chosen, room = best_fillings(values, capacity), Counter(), capacity
        while room > 0:
            if values[last[room]] > 0:
                chosen[int(last[room])] += 1
            room -= last[room]
        times = min(max(min(STEP * counts[l], counts[l] - covered[l]), 1e-9 * counts[l]) / n for l, n in chosen.items())
        used[tuple(sorted(chosen.items(), reverse=True))] += times
        for length, n in chosen.items():
            covered[length] += n * times


def fill(room: int, left: dict[int, int], order: list[int]) -> Counter:
    """Lengths still left that fill the room as far as possible, long ones first."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in order:
        for _ in range(min(left[length], room // length)):
            grown = (reach | reach << length) & mask
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Configurations and how often each is used, so that every piece has exactly one place.

    The linear program's solution is rounded down, as far as its sequences are
    full. What is left over is packed sequence by sequence: the longest piece, then
    the best filling beside it. With few pieces per length, rounding down leaves
    everything to the second step.
    """
    left, plan = {l: n for l, n in counts.items() if n and l < capacity}, []
    if counts.get(capacity):
        plan.append(({capacity: 1}, counts[capacity]))
    for configuration, times in fractional_configurations(left, capacity).items():
        if int(times) and sum(l * n for l, n in configuration) == capacity:
            plan.append((dict(configuration), int(times)))
            for length, n in configuration:
                left[length] -= n * int(times)
    order = sorted((l for l in left if left[l]), reverse=True)
    while order:
        first = order[0]
        left[first] -= 1
        chosen = fill(capacity - first, left, order)
        left[first] += 1
        chosen[first] += 1
        times = min(left[l] // n for l, n in chosen.items())
        plan.append((dict(chosen), times))
        for length, n in chosen.items():
            left[length] -= n * times
        order = [l for l in order if left[l]]
    return plan


def places(plan: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """For runs of pieces of one length: first rank, pieces per sequence, first sequence and offset."""
    rows, ranks, sequence = [], Counter(), 0
    for configuration, times in plan:
        offset = 0
        for length, n in configuration.items():
            rows.append((length, ranks[length], n, sequence, offset))
            ranks[length] += n * times
            offset += n * length
        sequence += times
    names = ("length", "rank", "each", "sequence", "offset")
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(names, table.T))


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    ``ranks`` is the content of a tokenizer's rank file. Returns one row per piece: doc_id, piece, start (the document's ids before
    it), length, ids_crc32, sequence_id and offset. Only documents of more than
    ``capacity`` tokens are cut. A null or empty text is its end id alone. Rows
    that repeat an id are packed each on its own; other columns are ignored; an
    empty input gives an empty result.
    """
    kind = dict(docs.dtypes)[id_col]
    pieces = materialize(tokenized_pieces(docs, ranks, capacity, end_id, id_col, text_col)
                         .withColumn("part", F.spark_partition_id()), "pieces")
    per_part = materialize(pieces.groupBy("part", "length").count(), "piece-counts")
    # One row per length.
    counts = {r[0]: r[1] for r in per_part.groupBy("length").agg(F.sum("count")).collect()}
    plan = places(pack_lengths(counts, capacity))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = (pieces.join(per_part.withColumn("before", F.coalesce(before, F.lit(0))), ["part", "length"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("turn")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ranks stay below 2^48, lengths below 2^15.
        keys = (plan["length"] << 48) + plan["rank"]
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            run = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            turn = rank - plan["rank"][run]
            sequence = plan["sequence"][run] + turn // plan["each"][run]
            offset = plan["offset"][run] + turn % plan["each"][run] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, PLACED.format(id=kind))
