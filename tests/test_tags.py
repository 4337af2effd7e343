"""Tag jobs: DuckDB cross-checks, dense ids and the factorisation's properties."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tally.operators.dense_ids import dense_ids
from tally.plans import sql_text
from tally.plans import tags as T

from helpers import assert_same_rows, duckdb_rows, spark_rows

CHECKED = [
    ("post_tags", T.post_tags, False),
    ("tag_dictionary", T.tag_dictionary, False),
    ("tag_interactions", T.tag_interactions, False),
    ("top_tags", T.top_tags, True),
    ("unparsed_tag_posts", T.unparsed_tag_posts, False),
]


@pytest.fixture(scope="module")
def posts(spark, sf_dir):
    return spark.read.parquet(os.path.join(sf_dir, "posts.parquet")).select("_Id", "_Tags")


@pytest.mark.parametrize("name,job,ordered", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_duckdb(spark, sf_dir, posts, name, job, ordered):
    assert_same_rows(spark_rows(job(posts)), duckdb_rows(sql_text("tags", name), sf_dir), ordered)


def _posts(spark, rows):
    return spark.createDataFrame(rows, "_Id bigint, _Tags string")


def test_tag_syntax(spark):
    posts = _posts(spark, [(1, "<scala><apache-spark>"), (2, "<a><c#><><<b>>x<a>"), (3, "<Aa><BB>"),
                           (4, None), (5, "plain text"), (6, "|a|b|"), (7, "")])
    got = sorted((r.post_id, r.position, r.tag) for r in T.post_tags(posts).collect())
    assert got == [(1, 0, "<scala>"), (1, 1, "<apache-spark>"), (2, 0, "<a>"), (2, 1, "<c#>"),
                   (2, 2, "<b>"), (2, 3, "<a>"), (3, 0, "<Aa>"), (3, 1, "<BB>")]
    ids = {r.tag: r.tag_id for r in T.tag_dictionary(posts).collect()}
    assert sorted(ids.values()) == list(range(len(ids)))
    assert ids["<Aa>"] != ids["<BB>"]
    assert [t for t, _ in sorted(ids.items(), key=lambda kv: kv[1])] == sorted(ids)
    assert sorted(r.post_id for r in T.unparsed_tag_posts(posts).collect()) == [5, 6, 7]
    top = [(r.tag, r.posts) for r in T.top_tags(posts).collect()]
    assert top[0] == ("<Aa>", 1) and len(top) == 7


def test_dense_ids_span_partitions(spark):
    values = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("v"))
    ids = dense_ids(values.union(values), "v", "vid", partitions=7).collect()
    ordered = sorted((r.v for r in ids))
    assert len(ids) == 5000
    assert {r.v: r.vid for r in ids} == {v: i for i, v in enumerate(ordered)}


def test_affinity_reconstructs_training_pairs(spark, posts):
    affinity = T.tag_affinity(posts)
    rows = affinity.collect()
    occurrences = Counter((r.post_id, r.tag) for r in T.post_tags(posts).collect())
    assert Counter((r.post_id, r.tag) for r in rows) == occurrences
    assert all(math.isfinite(r.score) for r in rows)
    keys = [(-r.post_id, -r.score, r.tag) for r in rows]
    assert keys == sorted(keys)
    by_pair = {}
    for r in rows:
        assert by_pair.setdefault((r.post_id, r.tag), r.score) == r.score
    rmse = math.sqrt(sum((r.score - 1.0) ** 2 for r in rows) / len(rows))
    assert rmse <= 0.05


def test_fit_error_and_saved_factors(spark, posts, tmp_dir):
    err = T.tag_affinity_fit_error(posts).collect()[0]
    assert err.pairs == sum(1 for _ in T.post_tags(posts).collect())
    assert 0 <= err.rmse <= 0.05
    path = os.path.join(tmp_dir, "model")
    factors = T.tag_factors(posts, path)
    rows = factors.collect()
    assert sorted((r.tag, r.tag_id) for r in rows) == sorted(
        (r.tag, r.tag_id) for r in T.tag_dictionary(posts).collect())
    assert all(len(r.features) == T.RANK and all(math.isfinite(x) for x in r.features) for r in rows)
    from pyspark.ml.recommendation import ALSModel
    saved = ALSModel.load(path)
    assert saved.userFactors.count() > 0


def test_ids_beyond_32_bits(spark):
    # Made-up posts whose ids do not fit in 32 bits.
    big = 2 ** 40
    posts = _posts(spark, [(big + i, "<x><y>" if i % 2 else "<y><z>") for i in range(40)])
    rows = T.tag_affinity(posts, rank=5, max_iter=5).collect()
    assert {r.post_id for r in rows} == {big + i for i in range(40)}
    assert len(rows) == 80


def test_recommendations_match_brute_force(spark, posts):
    import numpy as np
    model = T.fit_tag_model(posts, rank=8, max_iter=5)
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.model.itemFactors.collect()}
    names = {r.tag_id: r.tag for r in model.dictionary.collect()}
    post_of = {r.post_index: r.post_id for r in model.interactions.select("post_index", "post_id").distinct().collect()}
    carried = {}
    for r in model.interactions.select("post_index", "tag_id").collect():
        carried.setdefault(r.post_index, set()).add(r.tag_id)
    k = 5
    expected = {}
    for p, x in users.items():
        scored = sorted(((-(x @ y), t) for t, y in items.items() if t not in carried.get(p, set())))
        expected[post_of[p]] = [(names[t], -s) for s, t in scored[:k]]
    for chunk_size in (10_000, 7):
        got = {}
        for r in T.tag_recommendations_from_model(model, k=k, max_broadcast_tags=chunk_size).collect():
            got.setdefault(r.post_id, []).append((r.rank, r.tag, r.score))
        assert set(got) == set(expected)
        for post, rows in got.items():
            rows.sort()
            assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
            assert len(rows) == min(k, len(items) - len(carried[next(p for p, q in post_of.items() if q == post)]))
            for (rank, tag, score), (etag, escore) in zip(rows, expected[post]):
                assert abs(score - escore) <= 1e-4
            assert [s for _, _, s in rows] == sorted((s for _, _, s in rows), reverse=True)


def test_factorisation_blocks_follow_the_session(spark):
    cores = spark.sparkContext.defaultParallelism
    assert T._block_counts(spark, 1000, None) == (cores, min(cores, 1000))
    # A vocabulary smaller than the core count gets one block per tag.
    assert T._block_counts(spark, 3, 64) == (64, 3)
    assert T._block_counts(spark, 0, None) == (cores, 1)
    assert T._block_counts(spark, 50, 0) == (1, 1)


def test_factorisation_quality_holds_for_any_block_count(spark, posts):
    for blocks in (1, 3):
        scored = T.fit_tag_model(posts, rank=8, max_iter=5, num_blocks=blocks).scored_pairs()
        rmse = scored.agg(F.sqrt(F.avg(F.pow(F.col("score") - F.col("rating"), 2)))).first()[0]
        assert rmse is not None and rmse < 0.2
