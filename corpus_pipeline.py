"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept. Each result is
written as Parquet under the shared checkpoint folder and read again, so a lost
executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellmart.llm import exact_dedup, jobs, language_id, mixing, near_dedup, packing
from wellmart.session import materialize
from wellmart.sources.surveys import read_table


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a known language."""
    return language_id.keep_identified(docs, jobs.language_model(spark, sf_dir))


def exact_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space."""
    return exact_dedup.keep_one_of_each(docs)


def near_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one_of_group(docs)


def sources_mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some several times, so that the sources have their target weights."""
    return mixing.apply_mix(docs)


def sequences_packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", identified_languages),
    ("exact deduplication", exact_copies_removed),
    ("near deduplication", near_copies_removed),
    ("mixing to target weights", sources_mixed),
    ("best-fit packing", sequences_packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
