"""Periodic runs, word pieces and whitened vectors against plain versions, on small rows with odd values."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from clickpath.llm import periodic_runs, pieces, whitening


def plain_runs(words, least_words=6, least_repeats=4):
    """All lags compared at all places; of stretches found at several lags, the smallest counts."""
    found = {}
    for lag in range(1, len(words) + 1):
        i = lag
        while i < len(words):
            start = i - lag
            while i < len(words) and words[i] == words[i - lag]:
                i += 1
            if i - start >= max(least_words, least_repeats * lag):
                found.setdefault((start, i), lag)
            i += i == start + lag
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def test_runs_equal_a_search_at_all_lags():
    draw = random.Random(1)
    for _ in range(3000):
        letters = "abc"[:draw.randint(1, 3)]
        words = draw.choices(letters, k=draw.randint(0, 40))
        place, part = draw.randint(0, len(words)), draw.choices(letters, k=draw.randint(1, 9))
        words[place:place] = (part * 6)[:draw.randint(0, 54)]
        words = (words * draw.choice([1, 1, 4]))[:150]
        limits = draw.choice([(6, 4), (3, 3), (10, 5), (1, 3), (20, 3)])
        assert periodic_runs.find_runs(words, *limits) == plain_runs(words, *limits)
    with pytest.raises(ValueError):
        periodic_runs.find_runs(["a"], least_repeats=2)


def test_runs_of_a_table(spark):
    texts = ["so it goes " * 5 + "on", "no no\tno no\nno no!", "ha " * 200_000, None, "", " \n", "é É " * 4]
    rows = [(i, t, [i]) for i, t in enumerate(texts)] + [(None, "x " * 6, None)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs array<int>")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(frame).collect()}
    assert got == {0: ([(0, 15, 3)], "so it goes on"), 1: ([], "no no no no no no!"), 2: ([(0, 200_000, 1)], "ha"),
                   3: ([], ""), 4: ([], ""), 5: ([], ""), 6: ([(0, 8, 2)], "é É"), None: ([(0, 6, 1)], "x")}
    assert periodic_runs.periodic_runs(frame).count() == len(rows)
    assert periodic_runs.periodic_runs(frame.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("stretch,short", [(1 << 20, 100), (8, 100), (1 << 20, 0)])
def test_pieces_equal_the_library(monkeypatch, model_file, stretch, short):
    monkeypatch.setattr(pieces, "STRETCH", stretch)
    monkeypatch.setattr(pieces, "SHORT", short)
    library, codec, draw = SentencePieceProcessor(model_file=model_file), pieces.PieceCodec(pieces.read_vocabulary(model_file), 50), random.Random(2)
    parts = ["a", "e", "th", "in", " ", "  ", "\n", "\t", "▁", "é", "日", "한", "😀", "\r", "\0", "1", "<s>", "<0x0A>", "er", "ing", "ﬁ", "\xa0"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 80))) for _ in range(500)] + [None, ""]
    ids = codec.encode(texts)
    assert ids.to_pylist() == [library.encode(t or "") for t in texts]
    assert codec.decode(ids) == [library.decode(i) for i in ids.to_pylist()]


def test_pieces_of_a_table(spark, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    texts = [None, "", " ", "One two  three\n", "ab" * 30_000, "word " * 300_000, "日本" * 5000]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")], "doc_id long, text string, ids string")
    got = pieces.encode_pieces(frame, model_file).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert list(r.ids) == library.encode(texts[r.doc_id] or "") and r.decoded == (texts[r.doc_id] or "")
    assert pieces.encode_pieces(frame.limit(0), model_file).count() == 0


def test_eigenvectors_by_slices():
    draw = np.random.default_rng(3)
    turn, _ = np.linalg.qr(draw.normal(size=(30, 30)))
    spectra = [np.linspace(0, 3, 30), np.repeat([5, 4, 1], 10), np.r_[5, 5 + 1e-12, 5 - 1e-9, np.zeros(27)], np.zeros(30),
               np.r_[1e9, np.linspace(1, 2, 29)]]
    for spectrum in spectra:
        a = turn @ np.diag(spectrum) @ turn.T
        a = (a + a.T) / 2
        values, vectors = whitening.leading_eigenvectors(a, 16)
        top = max(spectrum.max(), 1e-300)
        assert len(values) == min(16, np.count_nonzero(spectrum))
        assert np.allclose(values, np.sort(spectrum)[::-1][:len(values)], rtol=0, atol=1e-12 * top)
        assert np.allclose(a @ vectors, vectors * values, rtol=0, atol=1e-11 * top)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)


def test_whitened_vectors(spark):
    draw = np.random.default_rng(4)
    points = draw.normal(0, [3, 1, 0.5, 0.2], (300, 4)).tolist()
    rows = [(i, p, 1) for i, p in enumerate(points)] + [(7, points[7], 1), (None, points[8], 1), (900, [0.0] * 4, 1)]
    odd = [(901, None, 1), (902, [1.0, None, 0.0, 0.0], 1), (903, [float("inf")] * 4, 1), (904, [float("nan")] * 4, 1), (905, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int")
    got = whitening.whiten(frame, components=3).toPandas()
    assert len(got) == 3 * len(rows) and set(got["component"]) == {1, 2, 3} and got["identity_error"].max() < 1e-9
    steps = np.floor(64 * np.array([p for _, p, _ in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(steps, axis=0)
    n, centred = len(fit), fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert (got["n"] == n).all()
    for k in (1, 2, 3):
        mine = got[got["component"] == k].sort_values(["vec_id", "whitened"])
        plain = (steps - fit.mean(axis=0)) @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.allclose(np.sort(np.abs(mine["whitened"])), np.sort(np.abs(plain)), atol=1e-8)
        assert np.allclose(mine["explained"], values[-k] / values.sum(), rtol=1e-10)
        far = {i: int(((n * x - fit.sum(axis=0)) ** 2).sum()) for (i, _, _), x in zip(rows, steps) if i is not None}
        assert all(far[i] == d for i, d in zip(mine["vec_id"], mine["deviation"]) if i == i)
    assert whitening.whiten(frame.limit(0)).count() == 0
    assert whitening.whiten(frame.where("vec_id = 7")).count() == 0  # one distinct vector has no variance
