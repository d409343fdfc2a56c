"""Sequences of power-of-two lengths, none of which crosses documents.

A document of any length is a sum of powers of two, as its length in binary
says. Cut into such pieces, every piece is a full sequence of its own, so nothing is
padded and no sequence holds parts of two documents. Sequences of equal length have
neighbouring ids and form batches.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

# Ids of strings between spaces that a task remembers, in bytes of these strings.
REMEMBERED = 20_000_000

# A sequence id holds the length's exponent, the partition and the turn within both.
PARTITION_BITS, TURN_BITS = 24, 33


# White space between strings and A to Z in lower case, as the tokenizer puts them. Only these characters are
# sure to be white space for it too; others stay within a string.
FOLDED = bytes.maketrans(b"\n\t\r" + ascii_uppercase.encode(), b"   " + ascii_lowercase.encode())

# After a plain letter or digit, punctuation other than an apostrophe always begins a new token.
CLOSING_MARK = re.compile(rb"[,.;:!?)](?<=[a-z0-9].)")

# Plain words that are encoded in one go.
TOGETHER = 1000


class StringEncoder:
    """Token ids of texts for a tokenizer that drops white space, so that the strings between spaces are encoded each on its own.

    Strings that spell special tokens are ordinary text. Each string is encoded once and remembered as long as there is room.
    """

    def __init__(self, tokenizer: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.tokenizer.encode_special_tokens = True
        # The same vocabulary without the steps that leave plain words as they are.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        # Where the vocabulary marks the ends of words, ids of several words can be told apart.
        self.suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if self.suffix and token.endswith(self.suffix)]] = True
        self.known, self.room = {}, REMEMBERED

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as unsigned 32-bit numbers, little-endian."""
        folded = [CLOSING_MARK.sub(rb" \g<0>", (text or b"").translate(FOLDED)) for text in texts.cast(pa.binary()).to_pylist()]
        split = pc.split_pattern(pa.array(folded, pa.binary()), b" ")
        coded = split.flatten().dictionary_encode()
        strings = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.room < 0:
            self.known, self.room = {}, REMEMBERED
        self.learn([string for string in strings if string not in self.known])
        ids = pa.array([self.known[string] for string in strings], pa.large_binary()).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()

    def learn(self, strings: list[bytes]) -> None:
        """Remember the ids of new strings."""
        words = {string: word for string in strings if self.suffix and (word := plain_word(string))}
        for some in batched(words, TOGETHER):
            encoding, = self.plain.encode_batch_fast([" ".join(words[string] for string in some)], add_special_tokens=False)
            ids, start = np.array(encoding.ids, "<u4"), 0
            data, ends = ids.tobytes(), 4 * np.flatnonzero(self.ends_word[ids]) + 4
            for string, end in zip(some, ends.tolist(), strict=True):
                self.known[string] = data[start:end]
                start = end
        others = [string for string in strings if string not in words]
        for string, encoding in zip(others, self.tokenizer.encode_batch_fast([s.decode() for s in others], add_special_tokens=False)):
            self.known[string] = np.array(encoding.ids, "<u4").tobytes()
        self.room -= sum(map(len, strings))


def plain_word(string: bytes) -> str | None:
    """The string in lower case if it is one word of Latin letters, which normalisation otherwise leaves as it is."""
    word = string.decode().lower()
    return word if word.isalpha() and max(word) < "\u0180" else None


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, long ones first; only ``longest`` may repeat."""
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(longest.bit_length() - 1)) if tokens >> bit & 1]


def bucket_documents(docs: DataFrame, tokenizer: bytes, longest: int = 2048, end_id: int = 1,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document, followed by ``end_id``, into sequences of power-of-two lengths up to ``longest``, itself one.

    ``tokenizer`` is the content of a tokenizer file. Returns one row per sequence: the id, start (the document's ids before
    it), length, ids (unsigned 32-bit numbers, little-endian), doc_tokens and
    sequence_id. Ids rise with the length, so equal lengths lie together. A null or
    empty text is its end id alone. Rows that repeat an id are cut each on its own;
    other columns are ignored; an empty input gives an empty result.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    kind = dict(docs.dtypes)[id_col]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["start", "length", "ids", "doc_tokens", "sequence_id"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, turns, partition = StringEncoder(shared.value), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            # Few texts at a time, as some are very long.
            for at in range(0, batch.num_rows, 256):
                part, rows, out = batch.slice(at, 256), [], []
                for row, ids in enumerate(encoder.encode(part.column(1))):
                    ids += end_id.to_bytes(4, "little")
                    tokens, start = len(ids) // 4, 0
                    for length in binary_lengths(tokens, longest):
                        place = (length.bit_length() - 1 << PARTITION_BITS | partition) << TURN_BITS | turns[length]
                        rows.append(row)
                        out.append((start, length, ids[4 * start:4 * (start + length)], tokens, place))
                        turns[length] += 1
                        start += length
                columns = [pa.array(column, type_) for column, type_ in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows, pa.int32())), *columns], names=[id_col, *names])

    schema = f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema)
