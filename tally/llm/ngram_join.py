"""Exact Jaccard join of documents on word n-grams, by groups and their token unions.

1. Each text becomes its set of shingles; equal sets are joined to one node.
2. Sets are cut into parts such that two similar sets must agree on a whole part.
   Sets that share a part, directly or through others, form a neighbourhood.
3. Within a neighbourhood, sets are put into groups of similar ones. A set can only be
   similar to a member of a group if the union of the group's tokens covers enough of
   it; only such groups are opened and compared member by member.
4. The links found connect the nodes to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import stored
from tally.llm.texts import flat, mix, pieces, span_hashes, whole_windows, window_hashes, words

SHINGLE = 3
PERCENT = 90
GROUP = 32                # sets per group
BLOCK = 2048              # sets of a large neighbourhood that meet in one task
COMMON_SHARE = 1 / 1000   # shingles in more of the documents are left out of the parts
FULL = 3                  # shingles that a part of a long set holds at least
SURE = 28                 # equal parts expected of similar long sets; none has a chance of exp(-SURE)
_PIECE = 4 << 20


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's set begins.

    A-Z count as a-z. A text with fewer words than ``size`` has its whole word
    sequence as its one shingle; one without words has none.
    """
    texts = flat(column)
    found = words(texts)
    hashes = span_hashes(texts.data, found.start, found.end, lower=True)
    at, text = whole_windows(found.first, size)
    shingles = window_hashes(hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
    count = np.diff(found.first)
    for short in range(1, size):
        few = np.flatnonzero(count == short)
        if len(few):
            shingles = np.append(shingles, window_hashes(hashes, short)[found.first[few]] + np.uint64(short))
            text = np.append(text, few)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def _set_hashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(7))))
    return mix(total[first[1:]] - total[first[:-1]] + mix(np.diff(first)))


def _bands(largest: int, percent: int) -> np.ndarray:
    """Lower bounds of size bands; a band's sets get equally many parts."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * (1.15 if bounds[-1] < 100 else 1.4))))
    return np.array(bounds)


def _equal_parts(parts: int | np.ndarray, differ: int, shared: int) -> float | np.ndarray:
    """Expected equal parts with ``FULL`` or more shingles of two sets cut into ``parts``.

    The sets share ``shared`` shingles and differ in ``differ``, and hashes place each at random.
    """
    mean = max(0, shared) / parts
    return parts * np.exp(-differ / parts) * (1 - np.exp(-mean) * (1 + mean + mean ** 2 / 2))


@lru_cache(maxsize=None)
def _cuts(low: int, high: int, percent: int) -> tuple[int, int, int]:
    """Most shingles in which similar sets of a band differ, its parts, and how many of these must agree.

    Bands of long sets have 0 as the last: some of their parts agree by chance, if not by count.
    """
    differ = 2 * (high - 1) * (100 - percent) // (100 + percent)
    spare = 2 + differ * (100 - percent) // 80
    parts = np.arange(1, differ + spare)
    enough = _equal_parts(parts, differ, low * percent // 100) >= 1.4 * SURE
    return (differ, int(parts[enough.argmax()]), 0) if enough.any() else (differ, differ + spare, spare)


def part_hashes(shingles: np.ndarray, first: np.ndarray, common: np.ndarray, percent: int = PERCENT):
    """(set, hash) pairs such that any two different similar sets share a hash.

    Similar sets of sizes a and b differ in at most d = (a + b) (100 - percent) / (100 +
    percent) shingles. Cut by hash ranges into d + m parts, they agree on m parts at
    least. This also holds when ``common`` shingles are left out of all sets. Empty parts
    say little and are left out too: if all m agreeing parts are empty, both sets have m
    empty parts, and a set with so many also gives its parts with the common shingles,
    and if m of these are empty as well, the empty ones. Lower similarities make smaller
    parts, so m grows with them. Sets of a size near the next band give that band's parts as well.

    So many parts of a long set would hold a single shingle each, which unrelated long texts
    often share. The shingles that differ fall into parts at random and often together, so
    long sets are cut into fewer parts, and those of under ``FULL`` shingles are left out. Similar
    sets still agree on many; they agree on none with a chance of exp(-``SURE``) at most. A
    set with too few rare shingles for that gives its parts with the common ones too.
    """
    size = np.diff(first)
    bounds = _bands(int(size.max(initial=1)) * 100 // percent + 1, percent)
    band = np.searchsorted(bounds, size, side="right") - 1
    place = np.minimum(np.searchsorted(common, shingles), max(0, len(common) - 1))
    rare = common[place] != shingles if len(common) else np.ones(len(shingles), bool)
    levels = [(np.append(np.uint64(0), np.cumsum(np.where(used, mix(shingles), np.uint64(0)))),
               np.append(0, np.cumsum(used))) for used in (rare, np.ones(len(shingles), bool))]
    out_set, out_hash = [], []
    for i in np.flatnonzero(size > 0):
        reach = np.searchsorted(bounds, size[i] * 100 // percent, side="right") - 1
        for b in range(band[i], reach + 1):
            differ, parts, spare = _cuts(int(bounds[b]), int(bounds[b + 1]), percent)
            if not differ:
                continue  # similar sets of this size are equal
            edges = (np.arange(parts + 1) * (2.0 ** 64 / parts)).clip(max=2.0 ** 64 - 2048).astype(np.uint64)
            cut = first[i] + np.searchsorted(shingles[first[i]:first[i + 1]], edges)
            cut[-1] = first[i + 1]
            for level, (total, held) in enumerate(levels):
                if spare:
                    full = held[cut[1:]] > held[cut[:-1]]
                    more = (~full).sum() >= spare
                    if level and more:
                        full[:] = True
                else:
                    full = held[cut[1:]] - held[cut[:-1]] >= FULL
                    left_out = size[i] - (held[cut[-1]] - held[cut[0]])
                    shared = max(size[i], bounds[b]) * percent // 100 - left_out
                    more = _equal_parts(parts, differ, shared) < SURE
                keys = mix(total[cut[1:]] - total[cut[:-1]] + mix(np.arange(parts) + (b << 32) + (level << 48)))[full]
                out_set.append(np.full(len(keys), i))
                out_hash.append(keys)
                if not more:
                    break
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(empty + out_set), np.concatenate([np.zeros(0, np.uint64)] + out_hash)


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest connected node) of all nodes in ``edges`` (``a``, ``b``).

    Each round moves every node to its smallest neighbour and drops edges that became
    loops. All steps are joins and minimum aggregates over whole tables.
    """
    edges = stored(edges.select("a", "b").distinct(), "edges")
    roots = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        if roots is None:
            roots = lowest.select(F.col("a").alias("node"), F.col("low").alias("root"))
        else:
            roots = stored(roots.join(lowest, F.col("root") == F.col("a"), "left")
                           .select("node", F.coalesce("low", "root").alias("root")), "roots")
        moved = edges.join(lowest, "a").select(F.col("low").alias("x"), "b")
        moved = moved.join(lowest, moved["b"] == lowest["a"]).select("x", F.col("low").alias("y"))
        edges = stored(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "edges")
        if edges.isEmpty():
            return roots


def similar_sets(tokens: np.ndarray, first: np.ndarray, side: np.ndarray | None = None,
                 percent: int = PERCENT) -> np.ndarray:
    """Component (lowest set number) of each set under links of ``percent`` Jaccard or more.

    ``tokens[first[i]:first[i + 1]]`` are set i's, none empty. With ``side``, only sets of
    different sides are compared. Pairs already connected are not compared again.
    """
    n, size = len(first) - 1, np.diff(first)
    ids = np.unique(tokens, return_inverse=True)[1]
    component = np.arange(n)
    groups = np.argsort(tokens[first[:-1]], kind="stable")  # sets with the same least hash are alike
    seen = np.zeros(len(tokens) and ids.max() + 1, np.int32)
    covered = lambda chosen: np.add.reduceat(seen[ids], first[:-1]) if chosen is None else np.add.reduceat(
        seen[ids[np.repeat(first[chosen] - np.append(0, np.cumsum(size[chosen])[:-1]), size[chosen])
                 + np.arange(size[chosen].sum())]], np.append(0, np.cumsum(size[chosen])[:-1]))
    for a in range(0, n, GROUP):
        members = groups[a:a + GROUP]
        for m in members:
            seen[ids[first[m]:first[m + 1]]] = 1
        # A similar member shares at least ``percent`` of a set, and so does the group's union.
        enough = np.flatnonzero(100 * covered(None) >= percent * size)
        for m in members:
            seen[ids[first[m]:first[m + 1]]] = 0
        for m in members:
            near = enough[(component[enough] != component[m]) & (100 * size[enough] >= percent * size[m])
                          & (100 * size[m] >= percent * size[enough])]
            if side is not None:
                near = near[side[near] != side[m]]
            if not len(near):
                continue
            seen[ids[first[m]:first[m + 1]]] = 1
            shared = covered(near)
            seen[ids[first[m]:first[m + 1]]] = 0
            linked = near[100 * shared >= percent * (size[near] + size[m] - shared)]
            if len(linked):
                joined = np.append(component[linked], component[m])
                component[np.isin(component, joined)] = joined.min()
    return component


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE,
                percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest key reachable by links. A
    text that is null or has no word is alone. Rows with a null key link with nothing and
    have a null component; rows with equal keys are one document with several texts.

    Copies cost one row each. Only the texts of sets that have a neighbourhood are read
    again. A neighbourhood of over ``BLOCK`` sets is cut into blocks, and every two
    blocks meet in a task of their own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", _PIECE):
                token, times = np.unique(shingle_sets(piece.column("text"), size)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token[times > 1].view(np.int64)), pa.array(times[times > 1])],
                                                 names=["token", "times"])

    # A shingle of at least this share of the documents recurs within most pieces of
    # text. There are at most (shingles per document) / COMMON_SHARE such shingles.
    least = max(20, docs.count() * COMMON_SHARE)
    common = (rows.mapInArrow(repeated, "token long, times long").groupBy("token").agg(F.sum("times").alias("times"))
              .where(F.col("times") >= least).select("token").toPandas()["token"].to_numpy(np.int64))
    common = spark.sparkContext.broadcast(np.sort(common.view(np.uint64)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                shingles, first = shingle_sets(piece.column("text"), size)
                of, parts = part_hashes(shingles, first, common.value, percent)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("key"), pa.array(np.diff(first)), pa.array(_set_hashes(shingles, first).view(np.int64)),
                     pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(first))).astype(np.int32),
                                              parts.view(np.int64))], names=["key", "n", "node", "parts"])

    sets = stored(rows.mapInArrow(cut, f"key {key_type}, n long, node long, parts array<long>"), "shingle-sets")
    full = sets.where(F.col("key").isNotNull() & (F.col("n") > 0))
    nodes = stored(full.groupBy("node").agg(F.min("key").alias("key")), "distinct-sets")
    parts = full.join(nodes, ["node", "key"]).select("node", F.explode("parts").alias("part"))
    # The smallest node of each part stands for it: a part of k sets gives k - 1 edges.
    shared = stored(parts.repartition("part").sortWithinPartitions("part", "node")
                    .mapInArrow(_to_smallest, "a long, b long").distinct(), "shared-parts")
    result = full.select("key", "node")
    if not shared.isEmpty():
        places = connected(shared)
        blocks = places.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
        wanted = stored(nodes.join(places, "node").join(blocks, "root"), "neighbours")
        links = _links(rows, wanted, size, percent)
        result = result.join(connected(links), "node", "left").select("key", F.coalesce("root", "node").alias("node"))
    # Rows with equal keys tie their sets together as well; elsewhere this changes nothing.
    least_key = result.groupBy("node").agg(F.min("key").alias("component_id"))
    found = result.join(least_key, "node").groupBy("key").agg(F.min("component_id").alias("component_id"))
    found = found.withColumnRenamed("key", "_key")
    return sets.join(found, sets["key"] == found["_key"], "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "key").alias("component_id"))


def _to_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from the first node of each part to its others, in rows sorted by part and node."""
    last_part, low = None, None
    for batch in batches:
        part, node = batch.column("part").to_numpy(), batch.column("node").to_numpy()
        if not len(part):
            continue
        new = np.append(part[0] != last_part, part[1:] != part[:-1])
        start = np.maximum.accumulate(np.where(new, np.arange(len(part)), -1))
        first = np.where(start >= 0, node[start], low if low is not None else 0)
        last_part, low = part[-1], first[-1]
        other = first != node
        yield pa.RecordBatch.from_arrays([pa.array(first[other]), pa.array(node[other])], names=["a", "b"])


def _links(rows: DataFrame, wanted: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect the similar sets of each neighbourhood."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                shingles, first = shingle_sets(piece.column("text"), size)
                own = _set_hashes(shingles, first).view(np.int64) == piece.column("node").to_numpy()
                packed = [shingles[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([piece.column("root"), piece.column("node"), piece.column("blocks"),
                                                  pa.array(packed, pa.binary())],
                                                 names=["root", "node", "blocks", "tokens"]).filter(pa.array(own))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for _, near in rows.groupby("root"):
            near = near.drop_duplicates("node").sort_values("node")
            if len(near) > 1:
                sets = [np.frombuffer(t, np.uint64) for t in near["tokens"]]
                side = near["block"].to_numpy() if near["block"].nunique() > 1 else None
                node = near["node"].to_numpy()
                found = similar_sets(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), side, percent)
                linked = found != np.arange(len(node))
                edges.append(pd.DataFrame({"a": node[found[linked]], "b": node[linked]}))
        return pd.concat(edges) if edges else pd.DataFrame({"a": [], "b": []}, dtype=np.int64)

    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # As many sets have neighbours as the input has copies, so the plan is always a shuffle.
    sets = rows.join(wanted.hint("merge"), "key").select("root", "node", "blocks", "text").mapInArrow(
        tokens, "root long, node long, blocks int, tokens binary")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meeting = sets.withColumn("block", block).withColumn("other", other).withColumn(
        "task", F.when(F.col("blocks") == 1, F.struct(F.pmod(F.xxhash64("root"), F.lit(4 * n)).alias("root"),
                                                      F.lit(-1).alias("i"), F.lit(-1).alias("j")))
        .otherwise(F.struct("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))))
    return meeting.groupBy("task").applyInPandas(
        lambda rows: compare(rows), "a long, b long")
