"""Hard negatives against a plain search. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from barsight.llm import hard_negatives
from barsight.llm.vectors import embeddings

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string, score string"


def _table(spark, vectors, labels):
    return spark.createDataFrame(
        [(i, v, l, "extra", "extra") for i, (v, l) in enumerate(zip(vectors, labels))], SCHEMA)


def _expected(rows, anchors, length):
    """rows: {vec_id: (vector, label)}"""
    fit = {i: ([int(np.floor(256 * float(np.float32(c)))) for c in v], l) for i, (v, l) in rows.items()
           if v is not None and l is not None and len(v) == length and None not in v
           and np.isfinite(v).all()}
    ids, labels = np.array(list(fit), "i8"), np.array([l for _, l in fit.values()])
    x = np.array([v for v, _ in fit.values()], "i8").reshape(len(fit), length)
    out = []
    for a in filter(anchors, fit):
        scores = x @ np.array(fit[a][0], "i8")
        order = np.lexsort((ids, -scores))
        same = [k for k in order if labels[k] == fit[a][1] and ids[k] != a][:5]
        other = [k for k in order if labels[k] != fit[a][1]]
        for p in same:
            p_score = int(scores[p])
            band = [k for k in other if 30 * p_score <= 100 * int(scores[k]) <= 90 * p_score][:10]
            out += [(a, int(ids[p]), r, int(ids[k]), p_score, int(scores[k]))
                    for r, k in enumerate(band, 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [7, 65_536])
def test_negatives_match_a_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile)
    monkeypatch.setattr(hard_negatives, "STEP", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK", 5)
    rng = np.random.default_rng(4)
    # Clustered, coarse values: many ties, and bounds that rule rows out.
    centres = rng.normal(size=(12, 10)) * 2
    vectors = [(np.round(centres[rng.integers(12)] + rng.normal(size=10) / 3, 1)).tolist()
               for _ in range(400)]
    vectors += [vectors[0]] * 60 + [[0.0] * 10] * 3
    labels = rng.integers(0, 4, len(vectors)).tolist()
    vectors += [None, [None] * 10, [float("nan")] * 10, [1.0], [], vectors[1]]
    labels += [1, 1, 1, 1, 1, None]
    table = hard_negatives.whole_vectors(_table(spark, vectors, labels))
    got = hard_negatives.hard_negatives(table, "vec_id % 10 = 0").collect()
    rows = dict(enumerate(zip(vectors, labels)))
    assert sorted(map(tuple, got)) == _expected(rows, lambda i: i % 10 == 0, 10)


@pytest.mark.parametrize("vectors, labels", [
    ([], []), ([None], [1]), ([[1.0, 2.0]], [1]), ([[1.0], [1.0], [0.5]], [1, 1, 2])])
def test_small_tables(spark, vectors, labels):
    table = hard_negatives.whole_vectors(_table(spark, vectors, labels))
    got = hard_negatives.hard_negatives(table, "vec_id % 2 = 0").collect()
    length = len(vectors[0]) if vectors and vectors[0] else 0
    assert sorted(map(tuple, got)) == _expected(
        dict(enumerate(zip(vectors, labels))), lambda i: i % 2 == 0, length)


def test_segments_bound_products():
    rng = np.random.default_rng(6)
    x, y = rng.integers(-50, 50, (40, 13)).astype(float), rng.integers(-50, 50, (30, 13)).astype(float)
    for segments in (1, 4, 13, 20):
        (m, s), (n, t) = (hard_negatives.summaries(v, segments) for v in (x, y))
        assert (abs(x @ y.T - m @ n.T) <= s @ t.T + 1e-6).all()


def test_registered_query_on_odd_rows(spark, odd_dir):
    rows = {r["vec_id"]: (r["embedding"], None if r["label"] is None else
                          (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"])
            for r in embeddings(spark, odd_dir).collect()}
    got = hard_negatives.mined_negatives(spark, odd_dir).collect()
    assert sorted(map(tuple, got)) == _expected(rows, lambda i: i % 100 == 0, 64)
