"""Hard negatives against a ranking of all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tally.llm import hard_negatives as mining

ROWS = "vec_id long, label int, vector array<long>, low int, part int"


def plain_negatives(rows, count=5):
    """The contract of ``hard_negatives`` by sorting all rows for each anchor."""
    found = []
    for anchor, label, vector in rows:
        if anchor % 20:
            continue
        ranked = sorted((-int(np.dot(v, vector)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for p, positive, _ in [r for r in ranked if r[2] == label][:count]:
            near = [r for r in ranked if r[2] != label and 80 * -p <= 100 * -r[0] <= 100 * -p][:count]
            found += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("scale, block_rows", [(3, 2048), (200, 16), (2 ** 23, 64)])
def test_negatives_equal_a_ranking_of_all_pairs(spark, monkeypatch, scale, block_rows):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block_rows)  # small values give many ties
    rng = np.random.default_rng(5)
    centres = rng.normal(0, scale, (4, 20))
    rows = [(i, int(rng.integers(0, 3)), np.round(centres[i % 4] + rng.normal(0, scale, 20)).astype(int).tolist())
            for i in range(400)] + [(i, i % 2, [i - 410, 2, 1]) for i in range(400, 420)]
    odd = [(500, None, [1] * 20), (501, 1, None), (502, 1, [None] * 20), (None, 1, [1] * 20), (520, 1, [])]
    table = spark.createDataFrame([(*row, 0, 0) for row in rows + odd], ROWS)
    found = mining.hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)


def test_repeated_anchors_and_no_rows(spark):
    rows = [(0, 1, [2, 0]), (0, 1, [2, 0]), (1, 1, [3, 0]), (2, 2, [3, 1]), (3, 2, [-1, 0])]
    table = spark.createDataFrame([(*row, 0, 0) for row in rows], ROWS)
    found = mining.hard_negatives(table, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 6, 6)]
    assert mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_tails_stay_out_of_the_index_where_no_threshold_needs_them():
    vectors = np.zeros((3, 16))
    vectors[0, 0], vectors[1, 0], vectors[1, 15], vectors[2, 3] = 100, 100, 1, 1
    index = mining.TailIndex(np.arange(3), vectors, least=5_000.0, longest=100.0)
    assert sorted(index.ids) == [0, 1] and index.steps.tolist() == [1, 1]
    query = np.zeros(16)
    query[0], query[15] = 90, 40
    (ids, scores), = index.search(query, np.array([5_000]), np.array([10_000]), 2, own=-1)
    assert (ids.tolist(), scores.tolist()) == ([1, 0], [9_040, 9_000])


def test_searches_return_whole_numbers_and_no_rows_for_no_match():
    queries = pd.DataFrame({"id": [7], "label": ["a"], "vector": [[3, 1]], "low": [[5, 50]], "high": [[9, 60]]})
    blocks = pd.DataFrame({"label": ["a", "b"], "ids": [np.array(i).tobytes() for i in ([1, 7], [2, 3, 4])],
                           "vectors": [np.array(v).tobytes() for v in ([[2, 1], [2, 1]], [[9, 9], [2, 0], [2, 2]])]})
    search = lambda same_label, k: mining._search(queries, blocks, same_label, k)
    assert search(True, 5).values.tolist() == [[7, 0, 1, 7]]
    assert search(False, 1).values.tolist() == [[7, 0, 4, 8]]
    none = mining._search(queries, blocks.iloc[1:], True, 5)
    assert none.empty and search(False, 5).dtypes.tolist() == none.dtypes.tolist() == [np.dtype(np.int64)] * 4


def test_costly_vectors_are_computed_once_per_row(spark):
    rows = spark.range(9).selectExpr("id as vec_id", "1 as label", "transform(array(id, 2), x -> x * 3) as vector")
    found = mining.usable_rows(rows, "vec_id", "label", "vector")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("transform(") == 1
    assert [tuple(r) for r in found.where("id = 4").collect()] == [(4, "1", [12, 6], 2)]


def test_queries_find_the_same_together_as_alone():
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(0, 20, (300, 20)) * np.linspace(3, 0.1, 20))
    index = mining.TailIndex(np.arange(300), vectors, least=200.0, longest=400.0)
    low = [np.array([200 + 100 * i, 900][:1 + i % 2]) for i in range(9)]
    high = [x + 5_000 for x in low]
    together = index.search_all(vectors[:9], low, high, 4, np.arange(9))
    scores = vectors[:9] @ vectors.T
    for i, windows in enumerate(together):
        alone = index.search(vectors[i], low[i], high[i], 4, own=i)
        for (ids, best), (same_ids, same), a, b in zip(windows, alone, low[i], high[i]):
            plain = sorted((-s, v) for v, s in enumerate(scores[i]) if v != i and a <= s <= b)[:4]
            assert list(zip(-best, ids)) == list(zip(-same, same_ids)) == plain
