"""The stages on documents made up for these tests: what each keeps, and the pipeline as a whole."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from wellmart.llm import exact_dedup, language_id, mixing, near_dedup

VOCABULARY = {"aa": "the of and with house river stone bread light morning", "bb": "der und nicht haus fluss stein brot licht schön morgen"}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(6)
    text = lambda lang, n: " ".join(pick.choice(VOCABULARY[lang].split()) + (str(pick.randrange(99)) if i % 4 == 0 else "") for i in range(n))
    out = [(text(lang, 40), lang, source) for lang in VOCABULARY for source in ("web", "books", None) for _ in range(10)]
    out += [(out[0][0] + " \n", "aa", "web"), (out[1][0].rsplit(" ", 1)[0] + " other", "aa", "web"), ("%%% ### " * 30, None, "web"), (None, None, "web"), ("", "aa", "web")]
    return [(i, t, lang, source, None) for i, (t, lang, source) in enumerate(out)]


def test_pipeline_from_documents_to_sequences(spark, rows, scratch):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    # Of the copy and the near copy one each is left; junk and empty texts are gone.
    left = {r.doc_id for r in kept.collect()}
    assert len(left) == 60 and set(range(2, 60)) <= left
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} <= left | {0, 1, 60, 61} and len(packed) > 30
    places = Counter()
    for r in packed:
        places[r.sequence_id] += r.length
    assert max(places.values()) <= 1024


def test_identical_rows_of_a_group_leave_one(spark, rows):
    twice = spark.createDataFrame([rows[0], rows[0], rows[5], (None, *rows[7][1:]), (None, *rows[7][1:])], SCHEMA)
    assert Counter(r.doc_id for r in near_dedup.keep_one_of_group(twice).collect()) == {0: 1, 5: 1, None: 1}


def test_stages_take_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.learn_trigrams(docs.select("text", "lang"))
    empty = docs.limit(0)
    for stage in (lambda d: language_id.keep_identified(d, model), exact_dedup.keep_one_of_each, near_dedup.keep_one_of_group, mixing.apply_mix):
        assert stage(empty).count() == 0


def test_language_by_markup_suffix_and_host(spark):
    """Pages whose text says nothing take the language of their markup, their address and their host's other pages."""
    pick = random.Random(2)
    text = lambda lang: " ".join(pick.choice(VOCABULARY[lang].split()) for _ in range(25))
    page = lambda lang, host, body: (f"https://{host}/x?y=1", f"<html lang='{lang}'><script>the of and</script><p>{body}</p></html>")
    pages = [(i, *page(lang, f"{lang}{i % 4}.example.{lang}", text(lang))) for i in range(80) for lang in ("aa", "bb")]
    pages += [(1000, *page("bb", "new.example.bb", "")), (1001, "http://aa1.example.aa/", None), (1002, None, None), pages[0]]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    model = language_id.learn_trigrams(spark.createDataFrame([(text(lang), lang) for lang in VOCABULARY for _ in range(20)], "text string, lang string"))
    evidence = language_id.page_evidence(table["url"], table["html"])
    found = table.select("page_id", *[c.alias(n) for n, c in evidence.items()])
    first = found.where("page_id = 1000").first()
    assert (first.declared, first.suffix, first.host, first.domain, first.text.strip()) == ("bb", "bb", "new.example.bb", "example.bb", "")
    out = language_id.identify_language(found, model, "page_id", "text", *(found[c] for c in ("declared", "suffix", "host", "domain"))).collect()
    lang = {r.page_id: r.lang for r in out}
    assert len(out) == len(pages) and (lang[1000], lang[1001]) == ("bb", "aa") and lang[1002] in ("aa", "bb", "und")
