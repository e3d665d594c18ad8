"""Byte pairs, whitening and phrases against plain versions. All texts and vectors are made up for the test."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lablake.llm import byte_pairs, collocations, whitening

SCHEMA = "doc_id long, text string, lang string, ids string, word string"


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.word_vocabulary()


# ------------------------------------------------------------- byte pairs

PIECES = ["a", "ab", "aaaa", "the", "'s", "'LL", " ", "\t", "\x1c", "\x85", "\xa0", " ", "Σ", "İ", "é", "é", "̈", "1",
          "٣", "!", "??", "<|endoftext|>", "<|endoftext", "<|startoftext|>", "ᄒ", "ᅡ", "日本", "😀", "‍", "\x00", "ß"]


def test_ids_and_texts_equal_those_of_the_library(spark, vocabulary):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 20))) for _ in range(3000)]
    texts += [None, "", " \n", "x" * 50_000, "ab" * 20_000 + " end", texts[0], texts[0]]
    rows = [(i, t, None, "clash", "clash") for i, t in enumerate(texts)]
    encoded = byte_pairs.encode_texts(spark.createDataFrame(rows, SCHEMA), vocabulary)
    got = {r.doc_id: r for r in byte_pairs.decode_ids(encoded, vocabulary).collect()}
    library = Tokenizer.from_str(vocabulary)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids, repr(text)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_forgotten_words_are_encoded_anew(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 1)
    encoder = byte_pairs.Encoder(vocabulary)
    first = encoder.encode([b"some words here", b"and more"])
    assert encoder.encode([b"other words", b"some words here"])[1] == first[0]


def test_pairs_that_overlap_merge_from_the_left():
    index = byte_pairs.PairIndex([(0, 0, 2), (2, 1, 3), (2, 2, 4)])
    merged = index.merge([[0] * 5, [0, 0, 1], [0, 0, 0, 0, 1], [], [1]])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in merged] == [[4, 0], [3], [2, 3], [], [1]]
    with pytest.raises(ValueError):
        byte_pairs.PairIndex([(2, 1, 3), (0, 0, 2)])


# --------------------------------------------------------------- whitening


@pytest.mark.parametrize("shape", ["plain", "falling", "few", "equal", "groups", "constant"])
def test_directions_are_exact(shape):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(8 if shape == "few" else 200, 40))
    if shape in ("equal", "groups"):
        x = np.linalg.qr(x)[0] * (np.repeat([3, 2, 1, 1e-3], 10) if shape == "groups" else 1)
    x = x * {"falling": 0.6 ** np.arange(40), "constant": np.arange(40) % 3}.get(shape, 1)
    r = np.linalg.qr(x, mode="r")
    r = np.vstack([r, np.zeros((40 - len(r), 40))])
    diagonal, above, reflections = whitening.bidiagonal(r)
    values, vectors = whitening.directions(diagonal, above)
    found, size = reflections @ vectors, np.linalg.norm(x, 2)
    want = np.linalg.svd(x, compute_uv=False)
    assert np.abs(values[: len(want)] - want).max() < 1e-13 * size
    assert np.abs(found.T @ found - np.eye(40)).max() < 1e-11
    assert np.abs(x.T @ (x @ found) - found * values**2).max() < 1e-13 * size**2


def _embeddings(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string").write.parquet(os.path.join(folder, "embeddings.parquet"))


def test_whitened_vectors_match_a_covariance(spark, tmp_dir):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 20)) * np.linspace(1, 3, 20)).tolist()
    odd = [None, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [1e300] * 20, [1.0, 2.0], []]
    _embeddings(spark, tmp_dir, [(i, v, "clash") for i, v in enumerate([*vectors, vectors[7], vectors[7], *odd])])
    got = whitening.embedding_whitening(spark, tmp_dir).toPandas().sort_values(["vec_id", "component"])
    assert got.vec_id.unique().tolist() == list(range(302)) and (got.groupby("vec_id").size() == 16).all()
    x = np.floor(64 * np.array([*vectors, vectors[7], vectors[7]])).astype(np.int64) + 1_000_000
    fit = x[:300]
    away = 300 * x - fit.sum(axis=0)
    assert (got.n == 300).all() and got.deviation.tolist()[::16] == (away**2).sum(axis=1).tolist()
    centred = away[:300] / 300
    variances, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = (away / 300) @ axes[:, ::-1][:, :16] / np.sqrt(variances[::-1][:16])
    assert np.abs(np.abs(got.whitened.to_numpy().reshape(-1, 16)) - np.abs(want)).max() < 1e-9
    assert got.explained.tolist()[:16] == pytest.approx((variances[::-1] / variances.sum())[:16].tolist())
    assert got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-10


@pytest.mark.parametrize("rows, components", [([], 0), ([(1, None, "")], 0), ([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], 0), ([(1, [1.0, 2.0], ""), (2, [3.0, 2.0], "")], 1)])
def test_directions_without_variance_give_no_rows(spark, tmp_dir, rows, components):
    _embeddings(spark, tmp_dir, rows)
    assert whitening.embedding_whitening(spark, tmp_dir).count() == components * len(rows)


# ----------------------------------------------------------------- phrases


def _plain_phrases(rows, mining):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + m])) for m in range(1, mining.longest + 1) for i in range(len(words) - m + 1))
    often = {k: v for k, v in f.items() if v >= mining.threshold}
    out = {}
    for (lang, p), a in often.items():
        around = (v for (other, q), v in often.items() if other == lang and len(q) > len(p) and p in [q[i : i + len(p)] for i in range(len(q))])
        if len(p) > 1 and 100 * max(around, default=0) < mining.covered_percent * a:
            cuts = [(2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, i, p.decode(), -a, left, right, n[lang], -s) for lang, own in out.items()
            for i, (s, a, p, left, right) in enumerate(sorted(own)[: mining.most], 1)}


def test_phrases_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "STRETCH_BYTES", 2000)
    rng = random.Random(6)
    words = ["New", "york", "the", "of", "é", "x", "New york city", "in the middle of", ".", ",", "\n", "\t", "\xa0"]
    rows = [(" ".join(rng.choices(words, weights=range(13, 0, -1), k=rng.randint(0, 60))), rng.choice(["en", "en", "de", None])) for _ in range(300)]
    rows += [(None, "en"), ("", None), (" \t\n", "fr"), ("end", "en"), ("start", "en"), rows[0], rows[0], ("word " * 3000, "de")]
    docs = spark.createDataFrame([(i, t, lang, "clash", "clash") for i, (t, lang) in enumerate(rows)], SCHEMA)
    mining = collocations.Mining(threshold=7, most=40)
    got = {tuple(r) for r in collocations.collocations(docs, mining).collect()}
    assert got == _plain_phrases(rows, mining) and {r[0] for r in got} == {"en", "de", "und"}
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_merged_summaries_lose_no_frequent_key():
    rng = np.random.default_rng(7)
    stream = np.concatenate([rng.integers(0, 1 << 60, 30_000), np.repeat(np.arange(50), 31)]).astype(np.uint64)
    rng.shuffle(stream)
    summary = collocations.Summary(len(stream) // 30 + 1)
    for part in np.array_split(stream, 40):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
    assert set(range(50)) <= set(summary.frequent(30).tolist()) and 0 < summary.lost < 30 and len(summary.keys) <= summary.capacity
