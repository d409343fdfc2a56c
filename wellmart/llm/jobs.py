"""The text-preparation jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmart.llm import (exact_dedup, language_id, lattice_lm, length_buckets, mixing, near_dedup, packing, repeated_passages, secret_scan, sharding,
                          vector_codes, vector_dedup, whitening)
from wellmart.sources.surveys import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, from the folder given or named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and tokens in the documents, with their positions."""
    return secret_scan.scan_secrets(read_table(spark, base_dir, "documents"))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable two language models find each document; a seventh of the documents is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = lattice_lm.score_documents(read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are copies of one another but for white space, and which one stays."""
    return exact_dedup.deduplicate_exact(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str, map_folder: str | None = None) -> DataFrame:
    """Deal the documents to 40 shards of near equal bytes, going on from the slot map stored in ``map_folder``, if any."""
    placed, _ = sharding.shard_by_slots(read_table(spark, base_dir, "documents"), shards=40, map_folder=map_folder)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents share three quarters of their five-word shingles, directly or through others."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which embeddings nearly point the same way, directly or through others."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings as uncorrelated components of equal variance; one row per embedding and component."""
    return whitening.by_component(*whitening.whiten_vectors(read_table(spark, base_dir, "embeddings")))


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings as codes of four bytes, with what the codes lose per embedding and per label."""
    coded, books = vector_codes.compress_vectors(read_table(spark, base_dir, "embeddings"), keep=("label",))
    return vector_codes.with_group_error(coded, "label").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", F.col("group_error").alias("label_error"),
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def bucketed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokenized documents as sequences of power-of-two lengths, none of which crosses documents."""
    cut = length_buckets.bucket_documents(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                      F.lit(0).cast("long").alias("offset"))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document without passages of 200 bytes that occur elsewhere too."""
    return repeated_passages.remove_repeated_passages(read_table(spark, base_dir, "documents"))


def language_model(spark: SparkSession, base_dir: str) -> dict:
    """Trigram probabilities by language, learnt from labelled documents."""
    return language_id.learn_trigrams(read_table(spark, base_dir, "documents").select("text", "lang"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each web page by its text, markup, address and host."""
    pages = read_table(spark, base_dir, "pages")
    evidence = language_id.page_evidence(F.col("url"), F.col("html"))
    rows = pages.select("page_id", *[column.alias(name) for name, column in evidence.items()])
    return language_id.identify_language(rows, language_model(spark, base_dir), "page_id", "text",
                                         *(F.col(name) for name in ("declared", "suffix", "host", "domain")))
