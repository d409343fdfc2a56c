"""Language-model scores from the lattice of all subword segmentations.

The vocabulary is an existing subword tokenizer's; the weight of each piece is
learnt from the training documents. A word's probability is the sum over all ways
to cut it into pieces, computed once per distinct word by forward recursion in
log space. Texts are stored as word numbers of a chunk's own dictionary, so what
is shuffled is dictionaries, and no word list of the whole corpus is ever in one place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmart.llm.words import lower_words
from wellmart.session import materialize

# A chunk of texts is closed when its dictionary or its texts reach this many words.
CHUNK_DICTIONARY, CHUNK_WORDS = 600_000, 8_000_000

# Stands for the end of a text; no word contains a space.
END = b" "

# Mark of a word's beginning in the subword vocabulary.
BEGIN = "▁"

CHUNKED = "chunk long, doc_id {id}, words binary, word binary, number int, trained long"
SCORES = ("doc_id {id}, n_tokens long, n_known long, base_score double, score double")


def chunk_texts(docs: DataFrame) -> DataFrame:
    """Texts as word numbers, and each chunk's dictionary with counts of training words.

    ``docs`` has doc_id, text and held_out. Text rows have doc_id and words,
    dictionary rows have word, number and trained.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Chunk numbers are unique, as the partition that writes a chunk is part of them.
        chunk, numbers, counts, size = TaskContext.get().partitionId() << 32, {}, Counter(), 0

        def dictionary() -> pa.RecordBatch:
            n = len(numbers)
            trained = np.zeros(n, np.int64)
            trained[list(counts)] = list(counts.values())
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk] * n, pa.int64()), pa.nulls(n, kind), pa.nulls(n, pa.binary()), pa.array(numbers, pa.binary()),
                 pa.array(range(n), pa.int32()), pa.array(trained)], names=names)

        names = ["chunk", "doc_id", "words", "word", "number", "trained"]
        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, batch.num_rows, 128):
                part, texts = batch.slice(at, 128), []
                for text, held_out in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    words = [*lower_words(text), END]
                    for word in words:
                        if word not in numbers:
                            numbers[word] = len(numbers)
                    ids = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                    if not held_out:
                        counts.update(ids.tolist())
                    texts.append(zstandard.compress(ids.tobytes(), 1))
                    size += len(ids)
                n = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * n, pa.int64()), part.column(0), pa.array(texts, pa.binary()), pa.nulls(n, pa.binary()),
                     pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())], names=names)
                if len(numbers) > CHUNK_DICTIONARY or size > CHUNK_WORDS:
                    yield dictionary()
                    chunk, numbers, counts, size = chunk + 1, {}, Counter(), 0
        if numbers:
            yield dictionary()

    return docs.select("doc_id", "text", "held_out").mapInArrow(encode, CHUNKED.format(id=dict(docs.dtypes)["doc_id"]))


def subword_processor(model: bytes):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def count_pieces(words: DataFrame, model: bytes) -> dict[str, int]:
    """How often the tokenizer's own segmentation uses each piece in the training words."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, counts = subword_processor(shared.value), Counter()
        for batch in batches:
            texts = [w.decode() for w in batch.column(0).to_pylist()]
            for ids, n in zip(processor.encode(texts, num_threads=1), batch.column(1).to_pylist()):
                for piece in ids:
                    counts[piece] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())], names=["id", "n"])

    trained = words.where(F.col("trained") > 0).where(F.col("word") != F.lit(END)).select("word", "trained")
    # At most one row per piece of the vocabulary.
    rows = trained.mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n")).collect()
    return {int(r[0]): int(r[1]) for r in rows}


def piece_scores(counts: dict[int, int], model: bytes, ends: int) -> tuple[dict[str, float], float, float]:
    """Natural log-probabilities: of the pieces, of a single unknown byte, and of the end of a text.

    One is added to every count, and bytes share one more, so that no text is impossible.
    """
    processor = subword_processor(model)
    ordinary = [i for i in range(processor.get_piece_size())
                if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
    fallback = 1 + sum(n for i, n in counts.items() if processor.is_byte(i) or processor.is_unknown(i))
    total = math.log(sum(counts.get(i, 0) + 1 for i in ordinary) + fallback + ends + 1)
    # A piece has the mark at its beginning or not at all; others would count a word boundary twice.
    scores = {p: math.log(counts.get(i, 0) + 1) - total for i in ordinary if BEGIN not in (p := processor.id_to_piece(i))[1:]}
    return scores, math.log(fallback / 256) - total, math.log(ends + 1) - total


def word_probability(word: str, scores: dict[str, float], byte_score: float, longest: int) -> float:
    """Natural log of the summed probability of all segmentations of a word."""
    text = BEGIN + word.replace(BEGIN, "�")
    forward = [0.0]
    for end in range(1, len(text) + 1):
        terms = [forward[start] + scores[piece] for start in range(max(0, end - longest), end) if (piece := text[start:end]) in scores]
        terms.append(forward[-1] + byte_score * len(text[end - 1].encode()))
        top = max(terms)
        forward.append(top + math.log(sum([math.exp(t - top) for t in terms])) if len(terms) > 1 else top)
    return forward[-1]


def score_words(words: DataFrame, scores: dict[str, float], byte_score: float, end_score: float) -> DataFrame:
    """Add ``weight``, the word's log-probability, to the distinct words."""
    shared = words.sparkSession.sparkContext.broadcast(scores)
    longest = max(map(len, scores), default=1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [end_score if w == END else word_probability(w.decode(), shared.value, byte_score, longest) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(weights, pa.float64())], names=["word", "trained", "weight"])

    return words.select("word", "trained").mapInArrow(score, "word binary, trained long, weight double")


def score_documents(docs: DataFrame, model: bytes, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by two models learnt from the documents that are not ``held_out``.

    ``model`` is the content of a subword tokenizer file, ``held_out`` a boolean
    column. Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score
    (word counts plus one) and score (all segmentations), both log10. A text is its
    words in lower case and one end; a null or empty text is the end alone. Other
    columns are ignored, rows that repeat an id are scored each on its own, and an
    empty input gives an empty result.
    """
    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chunks = materialize(chunk_texts(rows), "chunks")
    entries = chunks.where("word IS NOT NULL").select("chunk", "word", "number", "trained")
    words = materialize(entries.groupBy("word").agg(F.sum("trained").alias("trained")), "words")
    total = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count(F.when(F.col("trained") > 0, 1)),
                      F.coalesce(F.sum(F.when(F.col("word") == F.lit(END), F.col("trained"))), F.lit(0))).first()
    tokens, distinct, ends = (int(v) for v in total)
    pieces, byte_score, end_score = piece_scores(count_pieces(words, model), model, ends)
    weighed = materialize(score_words(words, pieces, byte_score, end_score), "word-scores")
    known = entries.select("chunk", "word", "number").join(weighed, "word").select(F.col("chunk").alias("of_chunk"), "number", "trained", "weight")
    texts = chunks.where("words IS NOT NULL").select("chunk", "doc_id", "words")
    smooth = math.log10(tokens + distinct + 1)

    def score(texts: pa.Table, dictionary: pa.Table) -> pa.Table:
        number = dictionary.column("number").to_numpy()
        trained, weight = np.zeros(len(number)), np.zeros(len(number))
        trained[number], weight[number] = dictionary.column("trained").to_numpy(), dictionary.column("weight").to_numpy()
        base, log10_weight = np.log10(trained + 1) - smooth, weight / math.log(10)
        out = []
        for words in texts.column("words").to_pylist():
            ids = np.frombuffer(zstandard.decompress(words), np.int32)
            out.append((len(ids), int((trained[ids] > 0).sum()), float(base[ids].sum()), float(log10_weight[ids].sum())))
        columns = list(zip(*out)) or [[]] * 4
        return pa.table([texts.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.float64())],
                        names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = texts.groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(score, SCORES.format(id=kind))
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
