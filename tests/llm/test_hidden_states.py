"""The language model against direct sums over paths, plain counts and held-out texts."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from itertools import product
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsight.llm import hidden_states as hs
from barsight.llm.text import documents
from tests.llm.conftest import docs


def _model(classes=7):
    rng = np.random.default_rng(1)
    return hs.Model.from_counts(rng.random(hs.STATES), rng.random((hs.STATES, hs.STATES)),
                                rng.random((classes, hs.STATES)))


def test_likelihood_is_the_sum_over_all_paths():
    model, sequence = _model(), np.array([1, 5, 0, 3], "u2")
    total = sum(model.start[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])])
                * np.prod([model.emit[c, s] for c, s in zip(sequence, p)])
                for p in product(range(hs.STATES), repeat=len(sequence)))
    got = hs.log10_likelihoods(model, [sequence, sequence[:0], sequence[:1]])
    assert got[0] == pytest.approx(log10(total))
    assert got[1] == 0 and got[2] == pytest.approx(log10(model.start @ model.emit[1]))


def test_long_sequences_continue_over_pieces():
    model, rng = _model(), np.random.default_rng(2)
    for n in (hs.PIECE - 1, hs.PIECE, hs.PIECE + 1, 1000):
        sequence, state, log = rng.integers(0, 7, n).astype("u2"), None, 0.0
        for c in sequence:
            state = (model.start if state is None else state @ model.move) * model.emit[c]
            log, state = log + log10(state.sum()), state / state.sum()
        assert hs.log10_likelihoods(model, [sequence[:5], sequence])[1] == pytest.approx(log)


def test_training_rounds_never_lower_the_likelihood():
    rng, model = np.random.default_rng(3), _model()
    sequences = [np.concatenate([rng.integers(0, 3, 20), rng.integers(3, 7, 20)]).astype("u2")
                 for _ in range(30)]
    last = -np.inf
    for _ in range(8):
        now = hs.log10_likelihoods(model, sequences).sum()
        assert now > last - 0.5
        last, model = now, hs.Model.from_counts(*hs.expected_counts(model, *hs.overlapping_pieces(sequences)))


def test_expected_counts_keep_little_beside_the_states_of_each_word():
    rng = np.random.default_rng(5)
    sequences = [rng.integers(0, 7, 500).astype("u4") for _ in range(400)]
    tracemalloc.start()
    hs.expected_counts(_model(), *hs.overlapping_pieces(sequences))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 * 400 * 500


def test_long_texts_are_counted_as_if_in_one_piece(monkeypatch):
    model, rng = _model(), np.random.default_rng(4)
    # States that last, so that what stands before a cut matters behind it.
    model.move[:] = 0.02 / (hs.STATES - 1)
    np.fill_diagonal(model.move, 0.98)
    model.emit[:] = model.emit ** 4 / (model.emit ** 4).sum(0)
    sequences = [rng.integers(0, 7, n).astype("u4") for n in (0, 1, 40, 256, 257, 700, 5000)]
    cut = hs.expected_counts(model, *hs.overlapping_pieces(sequences))
    monkeypatch.setattr(hs, "PIECE", 10_000)
    whole = hs.expected_counts(model, *hs.overlapping_pieces(sequences))
    for got, want in zip(cut, whole):
        assert got.sum() == pytest.approx(want.sum()) and np.allclose(got, want, rtol=0.01, atol=0.1)
    assert whole[0].sum() == pytest.approx(6) and whole[1].sum() == pytest.approx(6254 - 6)


def _check_base(got, texts, held):
    count = Counter()
    for i, text in texts.items():
        if not held(i):
            count.update([*(text or "").encode().lower().split(), b" "])
    total, room = sum(count.values()), sum(count.values()) + 0.5 * (len(count) + 1)
    assert len(got) == len(texts)
    for row in got:
        words = [*(texts[row["doc_id"]] or "").encode().lower().split(), b" "]
        assert row["held_out"] == held(row["doc_id"]) and row["train_tokens"] == total
        assert row["n_tokens"] == len(words) and row["n_known"] == sum(w in count for w in words)
        assert row["base_score"] == pytest.approx(sum(log10((count[w] + 0.5) / room) for w in words))
        assert np.isfinite(row["score"]) and row["score"] < 0


def test_scores_of_the_odd_table(spark, odd_dir, monkeypatch):
    # Few held words, so that most counts come by the join.
    monkeypatch.setattr(hs, "HELD_WORDS", 5000)
    texts = {r["doc_id"]: r["text"] for r in documents(spark, odd_dir).collect()}
    got = hs.language_scores(spark, odd_dir).collect()
    _check_base(got, texts, lambda i: crc32(str(i).encode()) % 5 == 1)
    fresh = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in fresh) > sum(r["base_score"] for r in fresh)


def test_made_up_odd_texts(spark):
    texts = [None, "", "A a B", "x " * 1000, "é É", "new", "a"]
    got = hs.score(docs(spark, texts), F.col("doc_id") == 5).collect()
    _check_base(got, dict(enumerate(texts)), lambda i: i == 5)
    assert hs.score(docs(spark, texts).limit(0), F.lit(False)).count() == 0


def test_words_without_a_class_of_their_own_learn_their_states(spark, monkeypatch):
    # Two made-up languages; their rare words share an ending and a count. More frequent
    # words, in texts of their own, take up all single classes.
    monkeypatch.setattr(hs, "HELD_WORDS", hs.OWN_CLASSES + 100)
    common = {"a": "the of and to in is was for", "b": "le de et un en est pour que"}
    texts = [" ".join(f"{common[name]} {name}{(10 * i + k) % 100}zz" for k in range(10))
             for i in range(40) for name in common]
    texts += [" ".join(f"f{k}" for k in range(hs.OWN_CLASSES))] * 6
    fresh = [" ".join(f"the {name}{k + 50}zz of" for k in range(40)) for name in "ab"]
    got = hs.score(docs(spark, texts + fresh), F.col("doc_id") >= len(texts)).collect()
    own, foreign = [r for r in sorted(got, key=lambda r: r["doc_id"]) if r["held_out"]]
    assert own["base_score"] == pytest.approx(foreign["base_score"])
    assert own["score"] > foreign["score"] + 5
