"""Hard negatives by exact threshold joins over indexes that leave out short tails.

Vectors are cut into steps of a few dimensions each, those with most weight first. The norms
of two tails bound what the tails can add to a score (Cauchy-Schwarz), which saves work twice:
a vector's tail stays out of the index where no query's threshold needs it, and a partial
score is dropped as soon as it cannot reach the threshold any more. Thresholds start
high and fall until each window of scores holds as many vectors as asked for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import stored
from tally.operators.compute_once import with_computed

STEP = 8           # dimensions whose products are added at once
BLOCK_ROWS = 2048  # vectors of one index
TASK_BLOCKS = 8    # indexes of one task
TASK_QUERIES = 512
AT_ONCE = 32       # queries that go through an index together
_SLACK = 1 + 1e-9  # norms are rounded; bounds must not fall short
_FAR = 2 ** 62

_BLOCKS = "dim int, label string, block long, ids binary, vectors binary"


def _tails(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from each step on; the last column is zero."""
    squares = np.add.reduceat(vectors.astype(float) ** 2, np.arange(0, vectors.shape[1], STEP), axis=1)
    total = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.append(total, np.zeros((len(vectors), 1)), axis=1)) * _SLACK


class TailIndex:
    """Index of ``vectors`` for queries of at most norm ``longest`` and thresholds from ``least`` up."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, least: float, longest: float):
        self.order = np.argsort(-(vectors.astype(float) ** 2).sum(0), kind="stable")
        vectors = vectors[:, self.order]
        tails = _tails(vectors)
        # A tail that no query can bring to the least threshold is not indexed.
        steps = (tails[:, :-1] * longest >= least).sum(1)
        rows = np.argsort(-steps, kind="stable")[:(steps > 0).sum()]
        self.ids, self.steps = ids[rows], steps[rows]
        # Each step has its dimensions and tails side by side in memory.
        self.parts = [vectors[rows, i:i + STEP] for i in range(0, vectors.shape[1], STEP)]
        self.tails = tails[rows].T.copy()

    def search(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
               own: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best vectors in each window ``low`` to ``high``, best first.

        Ties go to the smaller id; vectors with the id ``own`` are left out.
        """
        return self.search_all(query[None], [low], [high], k, np.array([own]))[0]

    def search_all(self, queries: np.ndarray, low: list[np.ndarray], high: list[np.ndarray], k: int,
                   own: np.ndarray) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """As ``search`` for each query, with the products of a step worked out for all of them at once."""
        queries = queries[:, self.order]
        rest = _tails(queries)
        bound = rest[:, :1] * self.tails[0]
        bound[own[:, None] == self.ids] = -np.inf
        partial = np.zeros(bound.shape, queries.dtype)
        step = np.zeros(bound.shape, np.int32)  # -1: the score is complete
        top = bound.max(1, initial=0.0)
        wanted = [np.maximum(x, -t) for x, t in zip(low, top)]
        threshold = np.minimum(top, [float(x.max()) for x in high])
        found = [[(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in x] for x in low]
        left = np.arange(len(queries))  # the arrays above hold only queries that go on
        while len(left):
            for j in range(self.steps.max(initial=0)):
                live = (step == j) & (self.steps > j) & (bound >= threshold[:, None])
                if live.any():
                    partial += queries[:, j * STEP:(j + 1) * STEP] @ self.parts[j].T * live
                    step += live
                    np.copyto(bound, partial + rest[:, j + 1:j + 2] * self.tails[j + 1], where=live)
            done = (step == self.steps) & (bound >= threshold[:, None])
            for j in range(self.steps.min(initial=len(self.parts)), len(self.parts)):  # the tails left out of the index
                q, at = np.nonzero(done & (self.steps <= j))
                partial[q, at] += (queries[q, j * STEP:(j + 1) * STEP] * self.parts[j][at]).sum(1)
            step[done], bound[done] = -1, -np.inf
            for i, q in enumerate(left):
                ids, scores = self.ids[done[i]], partial[i, done[i]].astype(np.int64)
                for w, (best_ids, best) in enumerate(found[q]):
                    inside = (scores >= low[q][w]) & (scores <= high[q][w])
                    if not inside.any():
                        continue
                    best_ids, best = np.append(best_ids, ids[inside]), np.append(best, scores[inside])
                    first = np.lexsort((best_ids, -best))[:k]
                    found[q][w] = best_ids[first], best[first]
                    if len(first) == k:
                        wanted[q][w] = best[first[-1]]
            least = np.array([wanted[q].min(initial=np.inf) for q in left])
            on = (threshold > least) & (bound >= least[:, None]).any(1)
            gap = threshold - least
            threshold = np.where(gap > 4, least + gap / 4, least)[on]
            left, queries, rest, bound, partial, step = (x[on] for x in (left, queries, rest, bound, partial, step))
        return found


def _blocks(frames):
    """Vectors of one label with neighbouring ids, packed into one row."""
    for frame in frames:
        for (dim, label), rows in frame.groupby(["dim", "label"]):
            for i in range(0, len(rows), BLOCK_ROWS):
                part = rows.iloc[i:i + BLOCK_ROWS]
                ids = part["id"].to_numpy(np.int64)
                yield pd.DataFrame({"dim": [dim], "label": [label], "block": [ids[0]], "ids": [ids.tobytes()],
                                    "vectors": [np.stack(part["vector"].to_numpy()).astype(np.int64).tobytes()]})


def _search(queries: pd.DataFrame, blocks: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
    """The ``k`` best rows of ``blocks`` in each window of each query."""
    out = [(np.zeros(0, np.int64),) * 4]
    if len(queries) and len(blocks):
        asked, labels = np.stack(queries["vector"].to_numpy()).astype(np.int64), queries["label"].to_numpy()
        own = queries["id"].to_numpy(np.int64)
        low, high = ([np.asarray(w, np.int64) for w in queries[c]] for c in ("low", "high"))
        longest, least = float(_tails(asked)[:, 0].max()), min(w.min() for w in low)
        for label, ids, packed in zip(blocks["label"], blocks["ids"], blocks["vectors"]):
            meets = np.flatnonzero((labels == label) == same_label)
            if not len(meets):
                continue
            vectors = np.frombuffer(packed, np.int64).reshape(-1, asked.shape[1])
            # Doubles multiply faster, but hold whole numbers up to 2^53 only.
            whole = float(np.abs(vectors).max()) * float(np.abs(asked).max()) * asked.shape[1] < 2.0 ** 53
            index = TailIndex(np.frombuffer(ids, np.int64), vectors.astype(float) if whole else vectors, least, longest)
            for i in range(0, len(meets), AT_ONCE):
                some = meets[i:i + AT_ONCE]
                together = asked[some].astype(float) if whole else asked[some]
                found = index.search_all(together, [low[q] for q in some], [high[q] for q in some], k, own[some])
                for q, windows in zip(some, found):
                    for w, (best_ids, best) in enumerate(windows):
                        out.append((np.full(len(best), own[q]), np.full(len(best), w), best_ids, best))
    return pd.DataFrame(dict(zip(("query", "window", "id", "score"), map(np.concatenate, zip(*out)))))


def _best_in_windows(queries: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``query``, ``window``, ``rank``, ``id`` and ``score`` over all blocks.

    Each group of queries meets each group of blocks in a task whose size doesn't grow
    with the table, and which returns at most ``k`` rows per window.
    """
    n = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_groups = max(1, -(-queries.count() // TASK_QUERIES))
    block_groups = max(-(-n // query_groups), -(-blocks.count() // TASK_BLOCKS))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_groups)).cast("int")) \
        .withColumn("group", every(block_groups))
    right = blocks.withColumn("group", F.pmod(F.xxhash64("label", "block"), F.lit(block_groups)).cast("int")) \
        .withColumn("part", every(query_groups))
    keys = ("dim", "part", "group")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda asked, held: _search(asked, held, same_label, k), "query long, window int, id long, score long")
    order = Window.partitionBy("query", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_rows(vectors: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """``id``, ``label``, ``vector`` and ``dim`` of the rows that can take part.

    Vectors may come from costly expressions, which run once per row whatever is asked of them here.
    """
    column = lambda name: F.col(f"`{name}`")
    rows = with_computed(vectors, [], {"id": column(key).cast("long"), "label": column(label).cast("string"),
                                       "vector": column(vector).cast("array<long>")})
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
                      & ~F.exists("vector", lambda x: x.isNull())).withColumn("dim", F.size("vector"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100, key: str = "vec_id", label: str = "label",
                   vector: str = "vector") -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    Anchors are the rows where ``is_anchor`` holds. The score of a row is its inner product with
    the anchor; higher ones come first, ties by smaller key. An anchor's positives are its
    first ``positives`` other rows of the same label. For each of them, the result has the
    first ``negatives`` rows of other labels whose score is ``least_percent`` to
    ``most_percent`` of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. A positive with a negative score
    has none, nor has one without such rows.

    ``vector`` holds arrays of whole numbers, whose inner products must fit 56 bits. Rows
    with a null key, label, vector or component take no part, and only vectors of equal length
    meet. Of anchors with equal keys one is taken, with the smallest label and vector, and
    rows with an anchor's key are never its positives or negatives. Other columns are not read.
    """
    spark = vectors.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = usable_rows(vectors, key, label, vector)
    # Ranges of label and key split a label that holds many rows.
    blocks = stored(rows.select("dim", "label", "id", "vector").repartitionByRange(n, "label", "id")
                    .sortWithinPartitions("dim", "label", "id").mapInPandas(_blocks, _BLOCKS), "labelled-blocks")
    anchors = stored(usable_rows(vectors.where(is_anchor), key, label, vector).groupBy("id").agg(F.min(F.struct("label", "vector", "dim")).alias("a"))
                     .select("id", "a.*"), "anchors")
    anywhere = anchors.withColumn("low", F.array(F.lit(-_FAR))).withColumn("high", F.array(F.lit(_FAR)))
    near = stored(_best_in_windows(anywhere, blocks, True, positives), "positives")
    hundredth = lambda x: F.call_function("div", x, F.lit(100))
    # Whole-number limits of the scores wanted for each positive, in order of its rank.
    windows = (near.where("score >= 0").groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
               .select(F.col("query").alias("id"), "near",
                       F.transform("near", lambda p: hundredth(p["score"] * least_percent + 99)).alias("low"),
                       F.transform("near", lambda p: hundredth(p["score"] * most_percent)).alias("high")))
    asked = stored(anchors.join(windows, "id"), "windows")
    found = _best_in_windows(asked.drop("near"), blocks, False, negatives)
    positive = F.get("near", F.col("window"))
    return found.join(asked.select(F.col("id").alias("anchor_id"), "near"), F.col("query") == F.col("anchor_id")).select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
