"""Exact top-k inner-product search by block-at-a-time pruning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import stored

BLOCK_ROWS = 256
QUERY_ROWS = 1024

_BLOCKS = "dim int, block long, ids binary, vectors binary, low binary, high binary"


def _blocks(frames):
    """Blocks of neighbouring ids: their vectors as a matrix, and each term's extremes."""
    for frame in frames:
        for dim, rows in frame.groupby("dim"):
            for i in range(0, len(rows), BLOCK_ROWS):
                part = rows.iloc[i:i + BLOCK_ROWS]
                ids = part["id"].to_numpy(np.int64)
                vectors = np.stack(part["vector"].to_numpy()).astype(np.int64)
                yield pd.DataFrame({
                    "dim": [dim], "block": [ids[0]], "ids": [ids.tobytes()],
                    "vectors": [vectors.tobytes()], "low": [vectors.min(0).tobytes()],
                    "high": [vectors.max(0).tobytes()]})


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _exact(values: np.ndarray, other: np.ndarray) -> bool:
    """Whether inner products stay whole in double precision."""
    return float(np.abs(values).max(initial=0)) * float(np.abs(other).max(initial=0)) \
        * max(1, values.shape[-1]) < 2.0 ** 53


def search_blocks(query_ids, queries, blocks, k: int):
    """Top ``k`` of ``blocks`` for each query, as (query, id, score) arrays.

    A block's bound is the sum of the largest products its term extremes allow. Blocks
    are scored in falling order of their bounds, until a bound is below the kth score.
    """
    ids = [np.frombuffer(b, np.int64) for b in blocks["ids"]]
    dim = queries.shape[1]
    vectors = [np.frombuffer(b, np.int64).reshape(-1, dim) for b in blocks["vectors"]]
    low, high = (np.stack([np.frombuffer(b, np.int64) for b in blocks[c]]) for c in ("low", "high"))
    if _exact(queries, np.maximum(np.abs(low), np.abs(high))):  # doubles multiply faster
        queries, low, high = queries.astype(float), low.astype(float), high.astype(float)
        vectors = [v.astype(float) for v in vectors]
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    for query_id, query, bound in zip(query_ids, queries, bounds):
        top_ids, top = np.zeros(0, np.int64), np.zeros(0, queries.dtype)
        for b in np.argsort(-bound, kind="stable"):
            if len(top) == k and bound[b] < top[-1]:
                break
            scores = vectors[b] @ query
            good = ids[b] != query_id
            if len(top) == k:
                good &= scores >= top[-1]
            if good.any():
                top_ids, top = np.concatenate([top_ids, ids[b][good]]), np.concatenate([top, scores[good]])
                best = _best(top, top_ids, k)
                top_ids, top = top_ids[best], top[best]
        yield np.full(len(top), query_id), top_ids, top.astype(np.int64)


def top_k_search(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                 vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best rows.

    ``vector`` holds arrays of whole numbers; the score is their inner product, ties go
    to the smaller key, and a query never finds rows with its own key. Queries are the
    rows where ``is_query`` holds. Rows with a null key, vector or component take no
    part, and only vectors of equal length meet. Inner products must fit 64 bits.

    Vectors are packed into blocks of neighbouring keys. Every group of blocks meets
    every group of queries in a task of its own, whose size does not grow with the table; each
    task keeps ``k`` rows per query, so the last ranking sees few rows.
    """
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = vectors.select(F.col(key).cast("long").alias("id"), is_query.alias("is_query"),
                          F.col(vector).cast("array<long>").alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
    rows = rows.withColumn("dim", F.size("vector"))
    packed = stored(rows.select("dim", "id", "vector").repartitionByRange(n, "id")
                    .sortWithinPartitions("id").mapInPandas(_blocks, _BLOCKS), "vector-blocks")
    queries = stored(rows.where("is_query").select("dim", "id", "vector"), "vector-queries")
    # Groups of up to 64 blocks (16,384 vectors), but enough groups for every task.
    block_groups = max(n, -(-packed.count() // 64))
    query_groups = -(-max(1, queries.count()) // QUERY_ROWS)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_groups)).cast("int")) \
        .withColumn("group", every(block_groups))
    right = packed.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(block_groups)).cast("int")) \
        .withColumn("part", every(query_groups))

    def search(asked, blocks):
        found = []
        if len(asked) and len(blocks):
            found = list(search_blocks(asked["id"].to_numpy(np.int64),
                                       np.stack(asked["vector"].to_numpy()).astype(np.int64), blocks, k))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ("dim", "part", "group")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled(vector: Column, scale: int = 1024) -> Column:
    """Each component ``x`` as floor(``scale`` * x); null where one is null or not finite."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
