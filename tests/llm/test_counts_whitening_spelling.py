"""Token counts against the library, whitening against numpy, spelling variants against all pairs."""

import collections
import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from corsia.llm import spelling
from corsia.llm.exact_spectrum import joined_remainders, largest_roots, null_vectors, polynomial_modulo, primes_for
from corsia.llm.jobs import document_tokens, whitened_embeddings
from corsia.llm.spelling import spelling_variants
from corsia.llm.token_counts import TokenCounter, count_tokens, whole_tokens
from corsia.llm.whitening import whiten


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_the_library(spark, model_file):
    texts = [None, "", " ", "  a  b ", "\n\n x\n", "▁a ▁▁b", "<s> </s> <0x0A>", "é🤗‍漢", "a\tb\r\n", "\0a \0", "word " * 3000 + "x" * 5000]
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "again", "x"), (None, "no id", "x")]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), model_file).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_unproved_models_and_a_full_memory_count_the_same(model_file):
    with open(model_file, "rb") as f:
        model = f.read()
    draw = random.Random(1)
    texts = ["".join(draw.choices("abe ▁\n", k=60)) for _ in range(200)]
    want = TokenCounter(model, None)(texts)
    small = TokenCounter(model, whole_tokens(model), memory=100)
    assert [n for i in range(0, 200, 20) for n in small(texts[i:i + 20])] == want
    assert TokenCounter(model, frozenset())(texts) == want


def test_every_document_is_counted(spark, odd_dir, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = collections.Counter((d["doc_id"], n := len(library.encode(d["text"] or "")), n > 4096) for d in docs)
    assert collections.Counter((r["doc_id"], r["n_tokens"], r["over_limit"]) for r in document_tokens(spark, odd_dir).collect()) == want


def test_polynomial_roots_and_vectors_of_a_known_matrix():
    # Built from orthogonal integer vectors, so the eigenvalues are known: 18, 18, 18 and 0.
    basis = np.array([[1, 2, 2, 0], [2, 1, -2, 0], [2, -2, 1, 0]])
    matrix = (basis.T @ basis * 2).tolist()
    primes = primes_for(matrix)
    polynomial = joined_remainders(primes, [polynomial_modulo(np.array(matrix), p).tolist() for p in primes])
    assert polynomial == [0, -5832, 972, -54, 1]
    assert largest_roots(polynomial, 4, 54) == [18 << 64] * 3 + [0]
    vectors = null_vectors(matrix, 18 << 64, 3)
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-15) and np.allclose(vectors[:, 3], 0)


def _whitened(rows, count):
    """What numpy finds: deviation, share of variance and absolute whitened values of each vector."""
    whole = np.floor(64 * np.float32(rows).astype(float))
    fit = np.unique(whole, axis=0)
    values, units = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(len(fit.T), -1))
    values, units = values[::-1][:count], units[:, ::-1][:, :count]
    far = whole - fit.mean(axis=0)
    return len(fit), ((far * len(fit)) ** 2).sum(axis=1), values / np.cov(fit.T, bias=True).trace(), abs(far @ units) / np.sqrt(values)


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(200, 6)) * [1, .9, .7, .5, .3, .1]).tolist()
    vectors += vectors[:20]
    odd = [None, [], [None] * 6, [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, v, "clash") for i, v in enumerate(vectors)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    found = collections.defaultdict(list)
    for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, entries string"), 4).collect():
        found[r["vec_id"]].append(r)
        assert r["identity_error"] < 1e-9
    n, deviation, explained, white = _whitened(vectors, 4)
    assert set(found) == set(range(len(vectors)))
    for i, parts in found.items():
        parts.sort(key=lambda r: r["component"])
        assert [r["component"] for r in parts] == [1, 2, 3, 4] and {r["n"] for r in parts} == {n}
        assert int(parts[0]["deviation"]) == round(deviation[i])
        assert np.allclose([r["explained"] for r in parts], explained) and np.allclose([abs(r["whitened"]) for r in parts], white[i], atol=1e-9)


def test_whitening_of_few_or_huge_vectors(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whiten(table([])).count() == 0
    assert whiten(table([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    two = whiten(table([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (None, [-1e300, 0.0])])).collect()
    assert sorted(abs(r["whitened"]) for r in two) == [1.0, 1.0, 1.0] and {r["explained"] for r in two} == {1.0}
    assert {int(r["deviation"]) for r in two} == {(2 * 2**40) ** 2}


def test_embeddings_with_odd_rows_are_whitened(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    good = [r for r in rows if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all()]
    found = whitened_embeddings(spark, odd_dir).collect()
    assert len(found) == 16 * len(good)
    n, deviation, explained, _ = _whitened([r["embedding"] for r in good], 16)
    assert {(r["vec_id"], r["n"], r["deviation"]) for r in found} == {(r["vec_id"], n, round(d)) for r, d in zip(good, deviation)}
    assert np.allclose(sorted({r["explained"] for r in found}), sorted(explained))


def _one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


@pytest.mark.parametrize("most_blocks", [spelling.MOST_BLOCKS, 1])
def test_spelling_variants_equal_all_pairs(spark, most_blocks):
    draw = random.Random(4)
    words = ["".join(draw.choices("abéÿ", k=draw.randint(5, 8))) for _ in range(150)] + ["É" * 7, "aaaaaaab", "x" * 3000, "x" * 2999]
    texts = [" ".join(draw.choices(words, weights=[1 + i % 40 * 3 for i in range(len(words))], k=600)).replace("a", "A", 40) for _ in range(6)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([None, "", "12 ab", *texts])], "doc_id long, text string, n int")
    counts = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(texts)).split())
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    want = {}
    for word, n in kept.items():
        near = [w for w in kept if _one_edit(w, word)]
        best = min(near, key=lambda w: (-kept[w], w), default=None)
        want[word] = (n, len(near), best if best and kept[best] >= 2 * n else None)
    found = {r["word"]: r for r in spelling_variants(docs, ratio=2, most_blocks=most_blocks).collect()}
    assert {w: (r["n"], r["n_near"], r["form"]) for w, r in found.items()} == want
    for word, row in found.items():
        assert row["form_n"] == kept.get(row["form"])
        while want[word][2]:
            word = want[word][2]
        assert row["root"] == word


def test_no_words_have_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert spelling_variants(docs).count() == 0 and spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(docs, ratio=1)
