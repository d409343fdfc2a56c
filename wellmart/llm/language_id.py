"""Language identification by fusing evidence with Bayes' rule.

The text's likelihood in each language comes from hashed byte trigrams. The
language declared in the markup, the suffix of the address and the host add what
they usually go with: their counts by language are summed over the whole table by
grouped aggregation. A host's prior is smoothed towards its domain's, and that
towards the prior of all pages, so a rare host changes little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellmart.llm.document_keys import document_key, with_keys
from wellmart.session import materialize

# Distinct labelled texts per language from which trigrams are learnt, about, and trigram buckets.
SAMPLE, BUCKETS = 2000, 1 << 16

# Text that is no language has all trigrams alike.
OTHER = "und"

# Trigrams beyond this number do not make a text's evidence stronger, as they repeat each other.
EFFECTIVE = 60

# Weight of the wider prior, in pages.
SMOOTHING = 5.0


def trigrams(text: str | None) -> np.ndarray:
    """Bucket numbers of the byte trigrams of the text in lower case; digits count as spaces."""
    data = np.frombuffer(f" {text or ''} ".lower().translate(DIGITS).encode(), np.uint8).astype(np.uint32)
    return (data[:-2] * 7919 + data[1:-1] * 104729 + data[2:] * 1299709) % BUCKETS


DIGITS = dict.fromkeys(map(ord, "0123456789"), " ")


def learn_trigrams(labelled: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Natural log-probabilities of trigram buckets by language.

    ``labelled`` has text and lang. Of each language's distinct texts about ``sample``
    with the smallest hashes are used, whole, so a rare language is learnt too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                counts[lang] += np.bincount(trigrams(text), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())], names=["lang", "counts"])

    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("hash"))
    # The number of distinct texts is estimated to a few per cent, so the bound holds as closely.
    part = F.when(F.col("n") > sample, sample / F.col("n")).otherwise(1.0)
    parts = known.groupBy(F.col("lang").alias("of")).agg(F.approx_count_distinct("hash").alias("n")).select("of", part.alias("part"))
    parts = materialize(parts, "language-parts")
    is_chosen = (F.col("lang") == F.col("of")) & (F.shiftrightunsigned("hash", 1) / 2.0**63 <= F.col("part"))
    texts = known.join(F.broadcast(parts), is_chosen, "left_semi").dropDuplicates(["lang", "hash"])
    totals: dict[str, np.ndarray] = {}
    # One row per language and partition.
    for row in texts.select("text", "lang").mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int64)
    return {lang: np.log((counts + 0.1) / (counts.sum() + 0.1 * BUCKETS)) for lang, counts in sorted(totals.items())}


def text_likelihoods(rows: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Replace ``text`` by ``likelihood``: natural log by language, in the model's order and ``OTHER`` last."""
    weights = rows.sparkSession.sparkContext.broadcast(np.array([*model.values(), np.full(BUCKETS, -np.log(BUCKETS))]))
    place = rows.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, out = batch.slice(at, 512), []
                for text in part.column(place).to_pylist():
                    found = trigrams(text)
                    total = np.sum([weights.value[:, found[i:i + 65536]].sum(axis=1) for i in range(0, len(found), 65536)], axis=0) if len(found) else np.zeros(len(weights.value))
                    out.append(total * min(1, EFFECTIVE / max(len(found), 1)))
                columns = [pa.array(out, pa.list_(pa.float64())) if i == place else c for i, c in enumerate(part.columns)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["likelihood" if c == "text" else c for c in rows.columns]
    return rows.mapInArrow(score, ", ".join(f"`{n}` {'array<double>' if n == 'likelihood' else t}" for n, t in zip(names, dict(rows.dtypes).values())))


def posterior(logs: Column) -> Column:
    """Probabilities from log weights."""
    raised = F.transform(logs, lambda v: F.exp(v - F.array_max(logs)))
    return F.transform(raised, lambda v: v / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def soft_counts(rows: DataFrame, key: str, languages: int, into: str) -> DataFrame:
    """Pages by language under each value of ``key``, a page divided by its probabilities."""
    sums = [F.sum(F.col("share")[i]) for i in range(languages)]
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"of_{key}")).agg(F.array(*sums).alias(into))


def smoothed(counts: Column, wider: Column) -> Column:
    """Counts as probabilities, with ``SMOOTHING`` pages divided as in the wider group; without counts the wider ones."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.when(counts.isNull(), wider).otherwise(F.zip_with(counts, wider, lambda c, w: (c + SMOOTHING * w) / (total + SMOOTHING)))


def identify_language(rows: DataFrame, model: dict[str, np.ndarray], id_col: str, text_col: str, declared: Column | None = None,
                      suffix: Column | None = None, host: Column | None = None, domain: Column | None = None) -> DataFrame:
    """The most probable language of each row's whole text and other evidence.

    Returns the id, lang (``OTHER`` for text in none of the languages), probability
    and text_lang, the language by the text alone. Null evidence says nothing; an
    empty or null text leaves the decision to the rest. Rows that repeat an id are
    judged each on its own; other columns are ignored; an empty input gives an
    empty result.
    """
    evidence = {"declared": declared, "suffix": suffix, "host": host, "domain": domain}
    columns = [(F.lit(None) if c is None else c).cast("string").alias(name) for name, c in evidence.items()]
    languages = [*model, OTHER]
    scored = materialize(text_likelihoods(rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *columns), model), "likelihoods")
    scored = scored.withColumn("share", posterior(F.col("likelihood")))
    everything = scored.agg(*[F.sum(F.col("share")[i]) for i in range(len(languages))]).first()
    pages = sum(v or 0.0 for v in everything) + len(languages)
    prior = F.array(*[F.lit(((v or 0.0) + 1) / pages) for v in everything])
    joined = scored
    for key in evidence:
        if evidence[key] is not None:
            counts = materialize(soft_counts(scored, key, len(languages), f"n_{key}"), f"{key}-counts")
            joined = joined.join(counts, F.col(key) == F.col(f"of_{key}"), "left").drop(f"of_{key}")
        else:
            joined = joined.withColumn(f"n_{key}", F.lit(None).cast("array<double>"))
    # Declared language and suffix count by how much likelier they make a language than it is anyway.
    local = smoothed(F.col("n_host"), smoothed(F.col("n_domain"), prior))
    logs = F.zip_with("likelihood", local, lambda a, b: a + F.log(b))
    for key in ("n_declared", "n_suffix"):
        lift = F.zip_with(smoothed(F.col(key), prior), prior, lambda a, b: F.log(a / b))
        logs = F.zip_with(logs, lift, lambda a, b: a + b)
    names = F.array(*[F.lit(name) for name in languages])
    best = lambda values: F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))
    return (joined.withColumn("p", posterior(logs))
            .select(F.col("id").alias(id_col), best(F.col("p")).alias("lang"), F.array_max("p").alias("probability"), best(F.col("likelihood")).alias("text_lang")))


def page_evidence(url: Column, html: Column) -> dict[str, Column]:
    """Declared language, address suffix, host and domain of a web page, and its text without markup."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    host = F.when(host != "", host)
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1))
    return {"declared": F.when(declared != "", declared), "suffix": F.substring_index(host, ".", -1), "host": host,
            "domain": F.substring_index(host, ".", -2), "text": text}


def keep_identified(docs: DataFrame, model: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", least: float = 0.5) -> DataFrame:
    """Documents in one of the model's languages, with all their columns; the source serves as host.

    Documents without text, in no language or with a probability below ``least`` go.
    """
    written = docs.where(F.length(F.trim(text_col)) > 0)
    keyed = written.select(document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    found = identify_language(keyed, model, "key", "text", host=F.col("source"))
    kept = materialize(found.where((F.col("lang") != OTHER) & (F.col("probability") >= least)).select("key").distinct(), "identified")
    return with_keys(written, kept, id_col, text_col)
