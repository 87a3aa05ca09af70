"""Near-duplicate vectors against a comparison of all pairs. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from barsight.llm import vector_duplicates

SCHEMA = "vec_id bigint, embedding array<float>, label int, copies string, id string"


def _table(spark, vectors):
    return spark.createDataFrame(
        [(i, v, 0, "extra", "extra") for i, v in enumerate(vectors)], SCHEMA)


def _expected(vectors, length, cosine=0.95):
    arrays = [None if v is None or len(v) != length or None in v or not np.isfinite(v).all()
              or not np.any(v) else np.array(v, "f4").astype("f8") for v in vectors]
    fit = [i for i, a in enumerate(arrays) if a is not None]
    units = np.array([arrays[i] / np.linalg.norm(arrays[i]) for i in fit]).reshape(len(fit), length)
    linked = units @ units.T >= cosine
    low = np.array(fit)
    while len(fit):
        lower = np.where(linked, low, low.max()).min(axis=1)
        if (lower == low).all():
            break
        low = lower
    out = {i: (0, i, True) for i in range(len(vectors))}
    for k, i in enumerate(fit):
        out[i] = (int(linked[k].sum()) - 1, int(low[k]), int(low[k]) == i)
    return out


def _near(rng, base, cosine):
    base = base / np.linalg.norm(base)
    aside = rng.normal(size=len(base))
    aside -= aside @ base * base
    return cosine * base + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside)


def _check(spark, vectors, length):
    rows = vector_duplicates.near_duplicate_vectors(_table(spark, vectors)).collect()
    assert len(rows) == len(vectors)
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows} == _expected(
        vectors, length)


def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch):
    # Small tiles, so that the large group is cut into several.
    monkeypatch.setattr(vector_duplicates, "TILE", 40)
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(300, 32))]
    centre = rng.normal(size=32)
    vectors += [(_near(rng, centre, 0.985) * 7).tolist() for _ in range(130)]
    vectors += [vectors[5]] * 60 + [(2 * np.array(vectors[5])).tolist(), (-centre).tolist()]
    step = rng.normal(size=32)
    for _ in range(25):
        step = _near(rng, step, 0.97)
        vectors.append(step.tolist())
    vectors += [None, [0.0] * 32, [-0.0] * 32, [None] * 32, [float("nan")] * 32, [1.0], [],
                [float("inf")] + [0.0] * 31]
    order = rng.permutation(len(vectors))
    _check(spark, [vectors[k] for k in order], 32)


@pytest.mark.parametrize("vectors, length", [
    ([], 0), ([None, None], 0), ([[1.0, 0.0]], 2), ([[1.0, 0.0], [1.0, 0.1], [0.0, 1.0]], 2)])
def test_small_tables(spark, vectors, length):
    _check(spark, vectors, length)


@pytest.mark.parametrize("vectors", [1000, 10**8])
def test_pairs_at_the_threshold_share_a_cap(vectors):
    rng = np.random.default_rng(2)
    first = rng.normal(size=(600, 64))
    second = np.array([_near(rng, v, 0.951) for v in first])
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    caps = vector_duplicates.Caps(64, vectors)
    lists = [set(zip(*[a.tolist() for a in caps.containing(u)])) for u in (first, second)]
    assert len({row for row, _ in lists[0] & lists[1]}) / 600 > 0.99


def test_registered_query_on_odd_rows(spark, odd_dir):
    rows = vector_duplicates.near_duplicate_embeddings(spark, odd_dir).collect()
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(
        f"{odd_dir}/embeddings.parquet").collect()}
    assert {r["vec_id"]: r["n_links"] for r in rows} == {
        i: links for i, (links, _, _) in _expected([vectors[i] for i in sorted(vectors)], 64).items()}
