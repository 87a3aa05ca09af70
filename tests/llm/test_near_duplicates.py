"""Near-duplicate groups against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

import pytest

from barsight.llm import near_duplicates
from barsight.llm.text import documents
from barsight.operators.components import components
from tests.llm.conftest import docs


def _groups(texts: dict, width: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, 1))
                   } if words else set()
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted((i for i in texts if sets[i]), key=lambda i: len(sets[i]))
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            if percent * len(sets[j]) > 100 * len(sets[i]):
                break
            shared = len(sets[i] & sets[j])
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return {i: (len(sets[i]), top(i)) for i in texts}


def _made_up_texts():
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(60)]
    texts = [None, "", "  \n", "a", "A", "a b c", "A b\nC", "a b c d", "one two three four five"]
    for _ in range(12):
        # A chain: each text changes a few words of the one before.
        words = [word() for _ in range(rng.choice((30, 120, 400)))]
        for _ in range(15):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(1, 4)):
                words[rng.randrange(len(words))] = word()
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(5, 80))]) for _ in range(150)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_groups_match_a_comparison_of_all_pairs(spark, width, percent):
    texts = _made_up_texts()
    got = near_duplicates.near_duplicates(docs(spark, texts), width, percent).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got
            } == _groups(dict(enumerate(texts)), width, percent)


def test_groups_of_the_odd_table(spark, odd_dir):
    frame = documents(spark, odd_dir)
    texts = {r["doc_id"]: r["text"] for r in frame.collect()}
    got = near_duplicates.near_duplicate_groups(spark, odd_dir).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _groups(texts, 4, 85)


def test_first_of_each_group_stays(spark):
    long = " ".join(f"w{k}" for k in range(60))
    frame = docs(spark, [None, long, long + " end", "other words", long.upper()])
    loose = frame.filter("doc_id = 1").withColumn("doc_id", frame["doc_id"] + None)
    kept = near_duplicates.keep_first(frame.union(frame).union(loose))
    assert kept.columns == frame.columns
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in kept.collect()) == [
        (False, 0), (False, 1), (False, 3), (True, 0)]
    assert near_duplicates.keep_first(frame.limit(0)).count() == 0


def test_components_of_chains_rings_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 164)] + [(k, 500) for k in range(501, 540)]
    links += [(7, 8), (8, 9), (9, 7), (3, 3)]
    got = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(got) == 65 + 40 + 3
    assert {(r["id"], r["component"]) for r in got} == {
        *((k, 100) for k in range(100, 165)), *((k, 500) for k in range(500, 540)),
        (7, 7), (8, 7), (9, 7)}
