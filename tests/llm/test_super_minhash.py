"""SuperMinHash signatures and the groups found with them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tally.llm import super_minhash
from tally.llm.super_minhash import near_duplicates, signatures


def plain_groups(texts, percent):
    """(document, set size, smallest connected document) by comparing all pairs of sets."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("size, similarity", [(40, 0.6), (300, 0.3), (300, 0.85)])
def test_signatures_estimate_similarity_better_than_independent_hashes(size, similarity):
    rng = np.random.default_rng(3)
    shared = round(2 * size * similarity / (1 + similarity))
    errors = []
    for _ in range(80):
        tokens = rng.integers(0, 2 ** 63, 2 * size - shared).astype(np.uint64)
        a, b = signatures(np.append(tokens[:size], tokens[size - shared:]), np.array([0, size, 2 * size]))
        errors.append((a == b).mean() - shared / (2 * size - shared))
    independent = (similarity * (1 - similarity) / super_minhash.SLOTS) ** 0.5
    assert abs(np.mean(errors)) < independent and np.std(errors) < independent


@pytest.mark.parametrize("task_shingles", [super_minhash.TASK_SHINGLES, 300])
def test_groups_equal_all_pairs(spark, monkeypatch, task_shingles):
    monkeypatch.setattr(super_minhash, "TASK_SHINGLES", task_shingles)
    rng = random.Random(4)
    texts = [None, "", "  ", "one", "ONE", "one two", "one two", "x " * 30_000, "x " * 29_000]
    for length in (7, 9, 12, 25, 60, 150):
        base = rng.choices(range(1000), k=length)
        for _ in range(25):  # made-up near copies: a few words are changed
            copy = list(base)
            for _ in range(rng.randint(0, max(1, length // 15))):
                copy[rng.randrange(length)] = rng.randrange(1000)
            texts.append(" ".join(f"W{x}" if rng.random() < 0.5 else f"w{x}" for x in copy))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == plain_groups(texts, 85)


def test_odd_keys_and_no_rows(spark):
    rows = [(None, "a b c d e f g h"), (5, "a b c d e f g h"), (5, "z"), (3, "z"), (7, "q r"), (7, "q r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert found == [(3, 1, 3), (5, 1, 3), (5, 6, 3), (7, 1, 7), (7, 1, 7), (None, 6, None)]
    assert near_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(docs, percent=80)
