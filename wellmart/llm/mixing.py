"""Mixing sources to target weights with hash-threshold histograms.

Each document has a fixed hash. A source that should give part of its words
gives the documents whose hash lies below a threshold. The threshold comes from
a histogram of words by hash bucket; only the bucket in which the budget runs out
is divided again, until it holds a single hash. No rows are sorted, and the
same documents are taken in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellmart.operators.numbering import with_position
from wellmart.session import materialize

# Weights dealt to the sources in order of their names, again and again.
WEIGHTS = (1, 2, 3)

# A source gives at most this many times its own words.
MOST_REPEATS = 3

# Bits of the hash that one histogram resolves, and bits of the hash in all.
LEVEL_BITS, HASH_BITS = 12, 60

# What is left of a budget goes to documents of at most this part of it.
SMALL_PART = 4

WORD = r"[^ \t-\r]+"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_hash(id_value: Column, text: Column) -> Column:
    """A hash of ``HASH_BITS`` bits of the id, or of the text where there is no id."""
    digest = F.when(id_value.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_value))
    return F.shiftrightunsigned(digest, 64 - HASH_BITS)


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One narrow row per document: id, source, words and a hash of ``HASH_BITS`` bits."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
                       document_hash(F.col(id_col), F.col(text_col)).alias("hash"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words each source should give: source, source_size, target.

    All targets add up to all words. A source whose share exceeds ``most`` times
    its size is held there, and the excess goes to the others by weight.
    """
    sources = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    ranked = with_position(sources, [F.col("source").asc_nulls_last()], "position")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    weighed = ranked.select("source", "source_size", weight.cast("double").alias("weight"))
    most_words = F.col("source_size") * float(most)
    level, total = 0.0, weighed.agg(F.sum("source_size")).first()[0] or 0
    while True:
        held = most_words <= F.col("weight") * level
        row = weighed.agg(F.sum(F.when(held, most_words).otherwise(0.0)), F.sum(F.when(held, 0.0).otherwise(F.col("weight")))).first()
        if not row[1]:
            break
        raised = (total - row[0]) / row[1]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return weighed.select("source", "source_size", F.least(most_words, F.col("weight") * level).alias("target"))


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash ``threshold`` below which its documents use up the budget, and the budget ``left``.

    ``budgets`` has source, budget, low and most_words: only documents with a hash
    of at least ``low`` and at most ``most_words`` words take part. The document
    at which the budget runs out is taken if that comes nearer to the budget than leaving it.
    """
    found = budgets.select("source", "budget", "low", "most_words", F.lit(0).cast("long").alias("bucket_start"), F.lit(False).alias("done"))
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        # Of each source only the documents of the boundary bucket are counted again.
        above = shift + LEVEL_BITS
        still = found.where("not done").select(F.col("source").alias("of"), F.col("budget").alias("before"), "low", "most_words", "bucket_start")
        inside = sizes.join(still, sizes["source"].eqNullSafe(still["of"]) & (sizes["hash"] >= still["low"]) & (sizes["size"] <= still["most_words"])
                            & (F.shiftright(sizes["hash"], above) == F.shiftright(still["bucket_start"], above)))
        histogram = (inside.groupBy("of", "before", F.shiftright("hash", shift).alias("bucket"))
                     .agg(F.sum("size").alias("words"), F.min("hash").alias("first"), F.max("hash").alias("last")))
        # At most 2^LEVEL_BITS rows per source.
        running = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        boundary = (histogram.withColumn("through", running).where("through > before")
                    .groupBy("of").agg(F.min(F.struct("bucket", (F.col("before") - F.col("through") + F.col("words")).alias("rest"), "first", "last", "words")).alias("b")))
        joined = found.join(boundary, found["source"].eqNullSafe(boundary["of"]), "left")
        single = F.col("b.first") == F.col("b.last")
        taken = single & (F.col("b.words") <= 2 * F.col("b.rest"))
        # Without a boundary the budget covers every document that takes part.
        start = (F.when(F.col("done"), F.col("bucket_start")).when(F.col("b").isNull(), 1 << HASH_BITS)
                 .when(single, F.col("b.first") + taken.cast("long")))
        found = materialize(joined.select(
            "source", F.when(taken, 0.0).otherwise(F.coalesce("b.rest", "budget")).alias("budget"), "low", "most_words",
            F.coalesce(start, F.shiftleft("b.bucket", shift)).alias("bucket_start"),
            (F.col("done") | F.col("b").isNull() | single).alias("done")), "thresholds")
        if found.where("not done").isEmpty():
            break
    return found.select("source", F.col("bucket_start").alias("threshold"), F.col("budget").alias("left"))


def choose_documents(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: copies of every document, and two nested thresholds for one more copy.

    Below ``threshold`` every document is taken once more. What a long document at
    the threshold leaves of the budget goes to documents of at most ``small``
    words, those below ``small_threshold``. So a source misses its target by at most
    half of the document at which its budget runs out.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    budgets = materialize(targets.withColumn("copies", copies).select(
        "*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("low"), F.col("source_size").alias("most_words")), "budgets")
    first = hash_thresholds(sizes, budgets)
    small = F.floor(F.col("left") / SMALL_PART).cast("long")
    rest = materialize(first.select("source", F.col("left").alias("budget"), F.col("threshold").alias("low"), small.alias("most_words")), "rests")
    second = hash_thresholds(sizes, rest)
    named = rest.select(F.col("source").alias("s1"), F.col("low").alias("threshold"), F.col("most_words").alias("small"))
    last = second.select(F.col("source").alias("s2"), F.col("threshold").alias("small_threshold"))
    return (budgets.select("source", "source_size", "target", "copies")
            .join(named, F.col("source").eqNullSafe(F.col("s1"))).join(last, F.col("source").eqNullSafe(F.col("s2"))).drop("s1", "s2"))


def copies_taken(chosen: DataFrame, size: Column, digest: Column, most: int) -> Column:
    """How often a document of this size and hash is taken."""
    once_more = (digest < chosen["threshold"]) | ((size <= chosen["small"]) & (digest < chosen["small_threshold"]))
    return F.least(chosen["copies"] + once_more.cast("long"), F.lit(most)).cast("int")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How many words the mix takes of each document; one row per document.

    Returns doc_id, size, source_size, target, taken and copies. Documents are
    taken whole, 0 to ``most`` times. A null text has no words; a null source is a
    source of its own, last in order. Documents that share an id share a hash, so
    they are taken or left together; those without an id are told apart by their texts. An empty input gives an empty result.
    """
    sizes = materialize(document_sizes(docs, id_col, text_col, source_col), "sizes")
    chosen = choose_documents(sizes, source_targets(sizes, weights, most))
    copies = copies_taken(chosen, sizes["size"], sizes["hash"], most)
    return (sizes.join(chosen, sizes["source"].eqNullSafe(chosen["source"]))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies")))


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
              weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns."""
    sizes = materialize(document_sizes(docs, id_col, text_col, source_col), "sizes")
    chosen = choose_documents(sizes, source_targets(sizes, weights, most))
    columns = [docs[c] for c in docs.columns]
    digest = document_hash(docs[id_col], docs[text_col])
    copies = copies_taken(chosen, count_words(docs[text_col]), digest, most)
    return (docs.join(chosen, docs[source_col].eqNullSafe(chosen["source"]))
            .select(*columns, F.explode(F.array_repeat(F.lit(True), copies)).alias("_copy")).drop("_copy"))
