"""Removed passages against a direct search for every 50-byte string."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barsight.llm import repeated_passages as rp
from barsight.llm.text import documents
from tests.llm.conftest import docs


def _expected(texts):
    first, out = {}, {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - 49):
            if first.setdefault(raw[k:k + 50], i) < i:
                gone[k:k + 50] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[i] = (len(raw), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept)
    return out


def _check(frame, texts):
    got = rp.remove_repeated(frame).collect()
    assert len(got) == len(texts)
    want = _expected(texts)
    for r in got:
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"]], \
            r["doc_id"]


def test_made_up_texts(spark):
    rng = random.Random(4)
    passages = ["".join(rng.choice("abé \n\0") for _ in range(n)) for n in (48, 50, 51, 90, 400)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 500, "x" * 51, "ab" * 300, "ba" * 40]
    for _ in range(150):
        noise = "".join(rng.choice("cdefgh") for _ in range(rng.randrange(60)))
        texts.append(noise.join(rng.sample(passages, 3)) + noise)
    _check(docs(spark, texts), dict(enumerate(texts)))
    assert rp.remove_repeated(docs(spark, texts).limit(0)).count() == 0


def test_odd_table(spark, odd_dir):
    frame = documents(spark, odd_dir).filter("doc_id < 400")
    _check(frame, {r["doc_id"]: r["text"] for r in frame.collect()})


@pytest.mark.parametrize("shard", [1, 300, 10**6])
def test_shards_merge_to_the_same_owners(monkeypatch, shard):
    monkeypatch.setattr(rp, "SHARD_BYTES", shard)
    rng = random.Random(shard)
    pieces = [bytes(rng.choice(b"ab\0") for _ in range(4)) * rng.randrange(13, 20) for _ in range(60)]
    first = {}
    for i, p in enumerate(pieces):
        for k in range(len(p) - 49):
            first.setdefault(p[k:k + 50], i)
    got = rp.first_owners(pieces, np.arange(60))
    assert [g.tolist() for g in got] == [
        [first[p[k:k + 50]] for k in range(len(p) - 49)] for p in pieces]
