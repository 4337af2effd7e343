"""Periodic runs against a plain search for every period."""

from __future__ import annotations

import random

import numpy as np

from tally.llm.word_runs import collapse_runs, find_runs

TEXTS = "doc_id long, text string, runs string"


def plain_runs(words, shortest):
    """(start, length, period) of every stretch that keeps its smallest period to both ends."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(shortest, 2 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_short_alphabets_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randint(0, rng.randint(1, 3)) for _ in range(rng.randint(0, 40))]
        assert [tuple(run) for run in find_runs(np.array(words, int), 2).tolist()] == plain_runs(words, 2)


def test_collapsed_texts_and_odd_rows(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "one", "a " * 40_000, "x y " * 6, "x y " * 5 + "x", "Ab ab " * 7 + "ab ab"]
    for _ in range(150):  # made-up texts whose middle or end repeats
        head, part = (rng.choices("abcdefghij", k=rng.randint(1, 20)) for _ in range(2))
        texts.append("  ".join(head + part * rng.randint(1, 6) + head[:rng.randint(0, 5)]))
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], TEXTS)
    rows = {r.doc_id: r for r in collapse_runs(docs.union(docs.where("doc_id = 3"))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words, 12) if i != 4 else [(0, 40_000, 1)]
        assert [tuple(run) for run in rows[i].runs] == runs
        repeats = {w for s, n, p in runs for w in range(s + p, s + n)}
        assert rows[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in repeats).decode()
    assert collapse_runs(docs.limit(0)).count() == 0
