"""Exact deduplication by a tree-merge of digest runs.

Each input partition is a run of text digests. Runs are merged in rounds, up to
``FAN_IN`` runs at a time: rows of equal digests meet, one winner and a row
count stay, and the merged run goes on to the next round. A text held by a third
of all rows therefore shrinks to one row per run before runs meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellmart.llm.document_keys import document_key, with_keys
from wellmart.session import materialize

# Runs merged into one per round.
FAN_IN = 16

# Characters that do not count when texts are compared: space and U+0009 to U+000D.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text with every character of ``WHITE_SPACE`` deleted."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row per document: id, digest and bytes of the normalised text, length, run."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), F.char_length(text).cast("long").alias("length"),
                        without_white_space(text).alias("normal"))
            .select("doc_id", "length", F.unhex(F.sha2(F.col("normal").cast("binary"), 256)).alias("digest"),
                    F.octet_length("normal").alias("n_bytes"), F.spark_partition_id().alias("run")))


def merge_runs(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merge digest runs round by round into one row per distinct text.

    The winner is the longest original text, then the smallest id. Equal digests
    count as equal texts only if the texts also have equally many bytes.
    """
    last = digests.agg(F.max("run")).first()[0] or 0
    merged = digests.select("run", "digest", "n_bytes", F.struct((-F.col("length")).alias("shorter"), "doc_id").alias("best"),
                            F.lit(1).cast("long").alias("rows"))
    while True:
        last //= fan_in
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .groupBy("run", "digest", "n_bytes").agg(F.min("best").alias("best"), F.sum("rows").alias("rows")))
        if last == 0:
            return merged.select("digest", "n_bytes", F.col("best.doc_id").alias("keep_id"), F.col("rows").alias("group_size"))


def deduplicate_exact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      fan_in: int = FAN_IN) -> DataFrame:
    """Group documents whose texts are equal but for white space; one row per document.

    Returns doc_id, keep_id (the document that stays), group_size, kept and
    text_sha256 of the normalised text. A null text counts as empty, and all
    empty texts are one group. Rows that repeat both id and text are each
    returned, all with the same result. Other columns of the input are ignored;
    an empty input gives an empty result.
    """
    digests = materialize(text_digests(docs, id_col, text_col), "digests")
    copies = (merge_runs(digests, fan_in).where("group_size > 1")
              .withColumnsRenamed({"digest": "of_digest", "n_bytes": "of_bytes"}))
    grouped = digests.join(copies, F.expr("digest = of_digest AND n_bytes = of_bytes"), "left")
    return (grouped.withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay after exact deduplication, with all their columns.

    Rows that share an id, or have none, stay as long as their texts differ. Of rows
    that repeat both the id and the text of a kept document one stays.
    """
    keyed = docs.select(document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    kept = materialize(deduplicate_exact(keyed, "key", "text").where("kept").select(F.col("doc_id").alias("key")), "kept")
    repeated = materialize(kept.groupBy("key").count().where("count > 1").select("key"), "repeated-rows")
    if repeated.isEmpty():
        return with_keys(docs, kept, id_col, text_col)
    once = with_keys(docs, kept.join(repeated, "key", "left_anti"), id_col, text_col)
    return once.unionByName(with_keys(docs, repeated, id_col, text_col).dropDuplicates([id_col, text_col]))
