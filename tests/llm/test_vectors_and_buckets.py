"""Whitening, vector codes and length buckets against direct calculations, on rows made up for these tests."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wellmart.llm import length_buckets, vector_codes, whitening
from wellmart.llm.contour_eigen import largest_eigenpairs

SCHEMA = "vec_id long, embedding array<float>, label int, error string, deviation string, x int"


@pytest.fixture(scope="module")
def vectors():
    """Vectors around a few centers; repeated ones, odd ones, and one of another length."""
    random = np.random.default_rng(4)
    centers = random.standard_normal((7, 12))
    rows = [(1000 - i, [float(v) for v in np.float32(centers[i % 7] + 0.3 * random.standard_normal(12))], None if i % 5 == 0 else i % 3) for i in range(400)]
    rows += [rows[3], (5, rows[4][1], 1), (6, None, 1), (7, [math.nan] * 12, 1), (8, [None] + [1.0] * 11, 1), (9, [math.inf] * 12, None), (10, [], 2), (11, [1.0] * 5, 2)]
    return [(*r, "a", "b", 3) for r in rows]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame(vectors, SCHEMA).repartition(5)


def usable(vectors):
    return [r for r in vectors if r[1] and len(r[1]) == 12 and all(v is not None and math.isfinite(v) for v in r[1])]


def test_whitening(table, vectors):
    rows = usable(vectors)
    x = np.array([[math.floor(64 * v) + 1_000_000 for v in r[1]] for r in rows])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centered = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centered.T @ centered / n)
    values, directions = values[::-1], directions[:, ::-1]
    expected = (n * x - sums) / n @ directions / np.sqrt(values)
    out = whitening.by_component(*whitening.whiten_vectors(table, components=5)).collect()
    assert len(out) == 5 * len(rows)
    by_id = {r[0]: i for i, r in enumerate(rows)}
    signs = {}
    for r in out:
        i, c = by_id[r.vec_id], r.component - 1
        assert r.n == n and r.deviation == sum(int(v) ** 2 for v in n * x[i] - sums) and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[c] / values.sum(), rel_tol=1e-9)
        sign = signs.setdefault(c, np.sign(r.whitened * expected[i, c]))
        assert math.isclose(r.whitened, sign * expected[i, c], abs_tol=1e-8)


def test_vectors_that_do_not_vary_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    white, learnt = whitening.whiten_vectors(same)
    assert learnt.n == 1 and [len(r.whitened) for r in white.collect()] == [0, 0, 0]
    assert whitening.by_component(white, learnt).count() == 0
    for empty in (same.limit(0), same.selectExpr("vec_id", "CAST(NULL AS array<double>) AS embedding")):
        assert whitening.by_component(*whitening.whiten_vectors(empty)).count() == 0
        assert vector_codes.compress_vectors(empty)[0].count() == 0


def test_huge_entries_do_not_stop_whitening(spark):
    huge = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (3, [0.0, 2.0])], "vec_id long, embedding array<double>")
    out = whitening.whiten_vectors(huge)[0].collect()
    assert [r.deviation for r in out if r.vec_id < 3] == [None, None] and all(np.isfinite(r.whitened).all() for r in out)


@pytest.mark.parametrize("matrix, wanted, found", [
    (np.diag([5.0] * 6 + [4.0] * 3 + [1.0]), 7, 7), (np.eye(9), 4, 4), (np.diag([3.0, 2, 0, 0]), 4, 2), (np.array([[2.0]]), 3, 1), (np.zeros((3, 3)), 2, 0),
    (np.diag(np.geomspace(1e6, 1e-3, 40)), 12, 12), (np.cov(np.random.default_rng(2).standard_normal((200, 50)).T), 16, 16)])
def test_eigenpairs_by_contour_integration(matrix, wanted, found):
    values, vectors = largest_eigenpairs(matrix, wanted)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:found], rel=1e-12, abs=1e-12) and len(values) == found
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(1.0, np.abs(matrix).max()))
    assert np.allclose(vectors.T @ vectors, np.eye(found), atol=1e-12)


def brute_force_codes(x, ids, parts, entries, rounds):
    first = x[np.argsort(ids, kind="stable")[:entries]]
    codes, errors, books = [], 0, []
    for a in range(0, x.shape[1], x.shape[1] // parts):
        part, book = x[:, a:a + x.shape[1] // parts], first[:, a:a + x.shape[1] // parts].copy()
        for turn in range(rounds + 1):
            apart = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            if turn < rounds:
                for e in set(nearest.tolist()):
                    book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        errors = errors + apart.min(axis=1)
        books.append(book)
    return np.array(codes).T, errors, books


@pytest.mark.parametrize("entries", [100, 9, 1])
def test_vector_codes(table, vectors, entries):
    rows = usable(vectors)
    x = np.array([[math.floor(1024 * v) for v in r[1]] for r in rows])
    codes, errors, books = brute_force_codes(x, [r[0] for r in rows], 4, entries, 4)
    coded, found = vector_codes.compress_vectors(table, keep=("label",), entries=entries)
    assert [b.tolist() for b in found] == [b.tolist() for b in books]
    by_label = Counter()
    for r, error in zip(rows, errors):
        by_label[r[2]] += int(error)
    expected = Counter((r[0], r[2], bytes(code.tolist()), int(error), by_label[r[2]]) for r, code, error in zip(rows, codes, errors))
    assert Counter(map(tuple, vector_codes.with_group_error(coded, "label").select("vec_id", "label", "code", "error", "group_error").collect())) == expected


def test_nearest_entries_with_ties():
    random = np.random.default_rng(1)
    entries, x = random.integers(-4, 5, (200, 3)), random.integers(-9, 10, (3000, 3))
    apart = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
    found, distance = vector_codes.SlicedCodebook(entries).nearest(x)
    assert (found == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


TEXTS = ["A short text, isn't it?", None, "", "  \n\t", "word " * 700, "é東京 ΣΑΣ x ́a b \x1c c\x85d", "it's <|endoftext|> 12345 ... é", "x" * 5000,
         "\r\nİstanbul 'S 'll", "A short text, isn't it?"]


def test_buckets_are_a_round_trip(spark):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        content = file.read()
    plain = Tokenizer.from_buffer(content)
    plain.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, length int").repartition(3)
    out = length_buckets.bucket_documents(docs, content, longest=64).orderBy("doc_id", "start").collect()
    joined = {i: b"" for i in range(len(TEXTS))}
    for r in out:
        assert r.start == len(joined[r.doc_id]) // 4 and r.length == len(r.ids) // 4 and r.length in (1, 2, 4, 8, 16, 32, 64)
        joined[r.doc_id] += r.ids
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(joined[i], "<u4").tolist() == ids
        assert {r.doc_tokens for r in out if r.doc_id == i} == {len(ids)}
        assert len([r for r in out if r.doc_id == i]) == len(ids) // 64 + (len(ids) % 64).bit_count()
    by_sequence = sorted((r.sequence_id, r.length) for r in out)
    assert len(dict(by_sequence)) == len(out) and [n for _, n in by_sequence] == sorted(n for _, n in by_sequence)
    assert length_buckets.bucket_documents(docs.limit(0), content).count() == 0
    with pytest.raises(ValueError):
        length_buckets.bucket_documents(docs, content, longest=100)


def test_new_words_are_encoded_together():
    """Texts made up for the test from letters, marks and spaces that normalisation treats in different ways."""
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        content = file.read()
    direct, encoder, handed = Tokenizer.from_buffer(content), length_buckets.StringEncoder(content), []
    direct.encode_special_tokens = True

    class Recorded:
        def encode_batch_fast(self, texts, plain=encoder.plain, **options):
            handed.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.plain = Recorded()
    random = np.random.default_rng(5)
    odd = list("aàZÉ9 ,.;:!?)('s\u2019\n\t\x0b\x85 \u0301İŉßẞ\u212aΣσ東ªµ<|>/w")
    texts = ["".join(random.choice(odd, 30)) for _ in range(2000)] + [" ".join("".join(random.choice(list("abcdéÖ"), 8)) for _ in range(3000))]
    ids = encoder.encode(pa.array(texts))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [e.ids for e in direct.encode_batch(texts, add_special_tokens=False)]
    assert sum(len(text.split()) for text in handed) > 3000 and len(handed) < 10
