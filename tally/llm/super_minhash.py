"""Near-duplicate groups from SuperMinHash signatures, bands and verified links.

1. Each text becomes its set of shingles; equal sets are joined to one node.
2. A set's signature is cut into bands. Sets with an equal band, directly or through
   others, form a neighbourhood.
3. Within a neighbourhood, sets whose signatures agree on enough slots are compared in
   full, and those that are similar are united. United sets aren't compared again.
4. The links between nodes give each document the smallest key it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.ngram_join import connected, shingle_sets
from tally.llm.tables import stored
from tally.llm.texts import mix, pieces

SHINGLE = 3
PERCENT = 85
BANDS, BAND_SLOTS = 36, 7   # a link of 85% shares no band with a chance of one in a million
SLOTS = BANDS * BAND_SLOTS
SPARE = 0.16                # signatures may agree on so much less than the sets: over six deviations
TASK_SHINGLES = 4_000_000   # shingles of one neighbourhood that one side of a task holds

_CHUNK = 1 << 17
_RANK_SHIFT = np.uint64(48)


def signatures(shingles: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of each set; set i is ``shingles[first[i]:first[i + 1]]``.

    Each element visits all slots in a random order of its own and offers slot number j of
    that order a random value between j and j + 1; a slot keeps the least value offered.
    So an element's values are spread over the ranks, which makes the similarity estimate
    vary less than with independent values. A set is done as soon as all its slots hold
    values below the next rank, usually after a few ranks. Sets without elements get the highest value.
    """
    best = np.full((len(first) - 1, slots), np.iinfo(np.uint64).max)
    flat_best = best.reshape(-1)
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for begin in range(0, len(shingles), _CHUNK):
        element, row = shingles[begin:begin + _CHUNK], of[begin:begin + _CHUNK]
        # The slots each element has yet to visit stand at the end of its row of ``order``.
        order = np.tile(np.arange(slots, dtype=np.uint16), (len(element), 1)).reshape(-1)
        at = np.arange(len(element)) * slots
        for rank in range(slots):
            random = mix(element + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
            other = at + rank + ((random >> np.uint64(40)) * np.uint64(slots - rank) >> np.uint64(24)).astype(np.int64)
            slot = order[other].astype(np.int64)
            order[other] = order[at + rank]
            value = (np.uint64(rank) << _RANK_SHIFT) | (random & np.uint64((1 << 40) - 1))
            np.minimum.at(flat_best, row * slots + slot, value)
            touched = np.unique(row)
            open_rows = np.zeros(len(best), bool)
            open_rows[touched] = best[touched].max(1) >= np.uint64(rank + 1) << _RANK_SHIFT
            left = open_rows[row]
            if not left.any():
                break
            element, row, at = element[left], row[left], at[left]
    return best


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature; different bands never meet."""
    slots = signature.reshape(len(signature), BANDS, BAND_SLOTS)
    found = np.zeros(slots.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_SLOTS):
        found = mix(found + slots[:, :, i])
    return found.view(np.int64)


def united_sets(signature: np.ndarray, tokens: list[np.ndarray], side: np.ndarray | None = None,
                percent: int = PERCENT) -> np.ndarray:
    """Component (lowest set number) of each set under links of ``percent`` Jaccard or more.

    Only sets of different components whose signatures agree on nearly that share of slots
    are compared. With ``side``, only sets of different sides are.
    """
    n, size = len(tokens), np.array([len(t) for t in tokens])
    component = np.arange(n)
    enough = (percent / 100 - SPARE) * signature.shape[1]
    for i in range(n - 1):
        later = np.flatnonzero((component[i + 1:] != component[i]) & (100 * size[i + 1:] >= percent * size[i])
                               & (100 * size[i] >= percent * size[i + 1:])) + i + 1
        if side is not None:
            later = later[side[later] != side[i]]
        for j in later[(signature[later] == signature[i]).sum(1) >= enough]:
            if component[j] == component[i]:
                continue
            shared = len(np.intersect1d(tokens[i], tokens[j], assume_unique=True))
            if 100 * shared >= percent * (size[i] + size[j] - shared):
                low, high = sorted((component[i], component[j]))
                component[component == high] = low
    return component


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE,
                    percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when their sets of ``size``-word shingles (A-Z as a-z) have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest key reachable by
    links. A text that is null or has no word is alone. A row with a null key links with
    nothing and has a null component. Rows with equal keys are one document with several
    texts. Other columns are not read. Similarities below 85 percent need wider bands.

    Every link reported is confirmed on the full sets. Equal texts cost one row each. A
    neighbourhood with many shingles is cut into blocks, and every two blocks meet in a task
    of their own.
    """
    if percent < PERCENT:
        raise ValueError(f"bands are made for similarities of {PERCENT} percent or more")
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                shingles, first = shingle_sets(piece.column("text"), size)
                count = np.diff(first)
                # Different sets of n and more elements are similar by n / (n + 1) at most.
                large = np.flatnonzero(100 * count >= percent * (count + 1))
                keep = np.repeat(100 * count >= percent * (count + 1), count)
                slots = signatures(shingles[keep], np.append(0, np.cumsum(count[large])))
                bands = band_hashes(slots)
                held, packed = np.zeros(len(count), np.int64), np.full(len(count), b"", object)
                held[large] = BANDS
                packed[large] = [row.tobytes() for row in slots.astype(np.uint16)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("key"), pa.array(count), pa.array(set_hashes(shingles, first)),
                     pa.ListArray.from_arrays(np.append(0, np.cumsum(held)).astype(np.int32), bands.reshape(-1)),
                     pa.array(packed, pa.binary())], names=["key", "n", "node", "bands", "signature"])

    sets = stored(rows.mapInArrow(sign, f"key {key_type}, n long, node long, bands array<long>, signature binary"),
                  "signatures")
    full = sets.where(F.col("key").isNotNull() & (F.col("n") > 0))
    nodes = stored(full.groupBy("node").agg(F.min("key").alias("key")), "distinct-sets")
    banded = full.join(nodes, ["node", "key"]).select("node", F.explode("bands").alias("band"))
    # The smallest node of each band stands for it, so k sets give k - 1 edges.
    lowest = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b")
    edges = stored(banded.join(lowest.select("band", "a"), "band").where("a <> node")
                   .select("a", F.col("node").alias("b")).distinct(), "shared-bands")
    result = full.select("key", "node")
    if not edges.isEmpty():
        links = _links(rows, sets, nodes, connected(edges), size, percent)
        result = result.join(connected(links), "node", "left").select("key", F.coalesce("root", "node").alias("node"))
    least_key = result.groupBy("node").agg(F.min("key").alias("component_id"))
    # Rows with equal keys are one document, so the components of their texts are one.
    found = result.join(least_key, "node").groupBy("key").agg(F.min("component_id").alias("component_id"))
    return sets.join(found.withColumnRenamed("key", "found"), F.col("key") == F.col("found"), "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def set_hashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """64-bit hash of each set, the same whatever text it comes from."""
    total = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(11))))
    return mix(total[first[1:]] - total[first[:-1]] + mix(np.diff(first))).view(np.int64)


def _links(rows: DataFrame, sets: DataFrame, nodes: DataFrame, places: DataFrame, size: int,
           percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect the similar sets of each neighbourhood."""
    near = stored(nodes.join(places, "node").join(sets.select("key", "node", "n", "signature"), ["key", "node"])
                  .dropDuplicates(["node"]), "neighbours")
    blocks = near.groupBy("root").agg(F.ceil(F.sum("n") / TASK_SHINGLES).cast("int").alias("blocks"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                shingles, first = shingle_sets(piece.column("text"), size)
                own = set_hashes(shingles, first) == piece.column("node").to_numpy()
                packed = [shingles[a:b].tobytes() for a, b in zip(first, first[1:])]
                kept = [piece.column(name) for name in ("root", "node", "blocks", "signature")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(packed, pa.binary())],
                                                 names=["root", "node", "blocks", "signature", "tokens"]).filter(pa.array(own))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        node = group["node"].to_numpy()
        side = group["block"].to_numpy() if group["block"].nunique() > 1 else None
        found = united_sets(np.stack([np.frombuffer(s, np.uint16) for s in group["signature"]]),
                            [np.frombuffer(t, np.uint64) for t in group["tokens"]], side, percent)
        linked = found != np.arange(len(node))
        return pd.DataFrame({"a": node[found[linked]], "b": node[linked]})

    # As many sets have neighbours as the input has copies, so the join is always a shuffle.
    whole = rows.join(near.join(blocks, "root").hint("merge"), "key").select(
        "root", "node", "blocks", "signature", "text").mapInArrow(
        tokens, "root long, node long, blocks int, signature binary, tokens binary")
    placed = whole.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = ("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return placed.groupBy(*pair).applyInPandas(compare, "a long, b long")
