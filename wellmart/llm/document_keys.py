"""Keys by which decisions on documents find their rows again.

An id alone does not tell rows apart: sources that were merged may use the same
ids for different texts, and some rows have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(id_col: str, text_col: str) -> Column:
    """The id and a digest of the text, never null; equal keys may both have a null id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))


def with_keys(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents whose keys are in ``kept`` (key), with all their columns."""
    wanted = kept.select(F.col("key.id").alias("_id"), F.col("key.digest").alias("_digest"))
    same = docs[id_col].eqNullSafe(wanted["_id"]) & (F.xxhash64(docs[text_col]) == wanted["_digest"])
    return docs.join(wanted, same, "left_semi")
