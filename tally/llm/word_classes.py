"""Exchange clustering of a whole vocabulary, with words and texts spread over tasks.

Texts are coded once in chunks that number their own words, and each block of words keeps
a list of the words it has in each chunk. In each sweep, chunks count the classes beside each
word that may move and send them to the word's block; there the word takes its new class, and
each chunk gets back the classes of its words. Neither texts nor words move again.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.tables import stored, stored_by

CHUNK_TOKENS = 1 << 20
BLOCK_WORDS = 1 << 14
BLOCK_PLACES = 1 << 17  # a word takes a place in each chunk that has it
_AT_ONCE = 1 << 13  # counts weighed for all classes at once
_BLOCK_WORDS = "block int, chunk long, words binary"
_BESIDE = "block int, chunk long, classes binary, kinds binary, beside binary, times binary"
_CLASSES = "chunk long, block int, classes binary"


def _log(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(between: np.ndarray) -> float:
    """Log likelihood of class pairs, up to a part that no move changes."""
    return float(_log(between).sum() - _log(between.sum(0)).sum() - _log(between.sum(1)).sum())


def best_classes(of: np.ndarray, word: np.ndarray, beside: np.ndarray, times: np.ndarray,
                 between: np.ndarray, classes: int) -> np.ndarray:
    """The class of each word that suits its neighbours best while all others stay.

    ``word`` (sorted), ``beside`` and ``times`` list the classes after each word, and those
    before it with ``len(between)`` added. The last classes of ``between`` take no words.
    """
    gain = np.zeros((len(of), classes))
    sides = np.concatenate([between.T, between])[:, :classes].astype(float)
    few = np.stack([_log(sides + n) - _log(sides) for n in range(1, 17)])  # most counts are small
    cuts = np.searchsorted(word, word[np.arange(_AT_ONCE, len(word), _AT_ONCE)])
    for a, b in zip([0, *cuts], [*cuts, len(word)]):
        if a == b:
            continue
        more, kind, old = times[a:b].astype(float), beside[a:b], of[word[a:b]]
        change = few[np.minimum(times[a:b].astype(int), len(few)) - 1, kind]
        many = np.flatnonzero(more > len(few))
        change[many] = _log(sides[kind[many]] + more[many, None]) - _log(sides[kind[many]])
        own = np.flatnonzero(old < classes)
        now = sides[kind[own], old[own]]
        change[own, old[own]] = _log(np.maximum(now, more[own])) - _log(np.maximum(now - more[own], 0))
        first = np.flatnonzero(np.diff(word[a:b], prepend=-1))
        gain[word[a:b][first]] = np.add.reduceat(change, first)
    own = np.flatnonzero(of < classes)
    for side in (0, 1):
        here = beside // len(between) == side
        count = np.bincount(word[here], times[here], len(of))
        total = np.repeat(between.sum(1 - side)[None, :classes], len(of), 0)
        total[own, of[own]] -= count[own]
        gain -= _log(np.maximum(total, 0) + count[:, None]) - _log(np.maximum(total, 0))
    new = gain.argmax(1)
    stays = np.zeros(len(of), bool)
    stays[own] = gain[own, new[own]] <= gain[own, of[own]] + 1e-9
    return np.where(stays, of, new)


def code_chunks(tokens: Iterator[np.ndarray], end: np.uint64) -> Iterator[pa.RecordBatch]:
    """Chunks of about ``CHUNK_TOKENS`` tokens: their distinct ``words``, and ``tokens`` as places in these.

    ``tokens`` has hashes of whole texts, each closed by ``end``. A chunk begins with one more ``end``.
    """
    held, size = [], 0
    for texts in tokens:
        held.append(texts)
        size += len(texts)
        if size >= CHUNK_TOKENS:
            yield _chunk(held, end)
            held, size = [], 0
    if held:
        yield _chunk(held, end)


def packed_places(at: np.ndarray) -> bytes:
    """Whole numbers with their low halves first, then the high ones, which are nearly all alike and shrink when stored."""
    return at.astype("<u2").tobytes() + (at >> 16).astype("<u2").tobytes()


def token_places(packed: bytes) -> np.ndarray:
    low, high = np.frombuffer(packed, "<u2").reshape(2, -1).astype(np.int32)
    return low | high << 16


def _chunk(held: list[np.ndarray], end: np.uint64) -> pa.RecordBatch:
    words, at = np.unique(np.concatenate([[end], *held]), return_inverse=True)
    return pa.RecordBatch.from_arrays([pa.array([words.tobytes()]), pa.array([packed_places(at)])],
                                      names=["words", "tokens"])


def spread_chunks(chunks: DataFrame) -> DataFrame:
    """``chunks`` with a number each, stored by it, so that sweeps move classes and counts but no text.

    A chunk takes megabytes, and tasks hold up to a row group at a time, so each chunk gets its own.
    """
    return stored_by(chunks.withColumn("chunk", F.monotonically_increasing_id()), "coded-texts", "chunk",
                     **{"parquet.block.row.count.limit": 1})


def block_spans(words: np.ndarray, shift: np.uint64) -> Iterator[tuple[int, int, int]]:
    """Each block that has some of the sorted ``words``, and where these begin and end."""
    block = (words >> shift).astype(np.int64)
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(words)]):
        yield int(block[a]), a, b


def words_by_block(chunks: DataFrame, shift: np.uint64) -> DataFrame:
    """The words of each chunk, stored by their block, so that sweeps needn't send them."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], np.uint64)
                blocks, parts = zip(*[(block, words[a:b].tobytes()) for block, a, b in block_spans(words, shift)])
                yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array([row["chunk"]] * len(blocks), pa.int64()),
                                                  pa.array(parts, pa.binary())], names=["block", "chunk", "words"])
    return stored_by(chunks.select("chunk", "words").mapInArrow(split, _BLOCK_WORDS), "block-words", "block")


def _distinct(listed: pa.Table, **places: bool) -> np.ndarray | tuple[np.ndarray, ...]:
    """Sorted distinct words of a block, whose lists are taken in order of their chunks."""
    words = [np.frombuffer(x, np.uint64) for x in listed.sort_by("chunk")["words"].to_pylist()]
    return np.unique(np.concatenate(words), **places)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so when the driver's garbage collector finds that nothing uses them, which
    may take longer than all sweeps together.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def cluster_words(chunks: DataFrame, types: int, places: int, end: np.uint64, seeds: np.ndarray, seed_classes: np.ndarray,
                  classes: int, sweeps: int = 8) -> tuple[DataFrame, np.ndarray]:
    """``word`` and ``class`` of all words, and how often each class follows each other.

    ``chunks`` comes from ``spread_chunks``, with ``types`` different words, and ``places`` if words
    of different chunks count as different. Both limit what a word's block receives. ``seeds`` (sorted) begin in ``seed_classes``, other
    words in none. Of the words with a class half may move at a time, so that neighbours do
    not swap for ever. Sweeps end when the likelihood no longer rises. ``end`` keeps class
    ``classes + 1``.
    """
    spark, all_classes = chunks.sparkSession, classes + 2
    shift = np.uint64(64 - max(3, int(np.ceil(np.log2(max(types / BLOCK_WORDS, places / BLOCK_PLACES, 1))))))
    block_words = words_by_block(chunks, shift)

    def movable(words: np.ndarray, of: np.ndarray, sweep: int) -> np.ndarray:
        return (words != end) & ((of >= classes) | ((words & np.uint64(1)) != np.uint64(sweep % 2)))

    def counter(sweep: int):
        def count(chunk: pa.Table, given: pa.Table) -> pa.Table:
            rows = []
            for row in chunk.to_pylist():
                words, at = np.frombuffer(row["words"], np.uint64), token_places(row["tokens"])
                if given.num_rows:
                    of = np.frombuffer(b"".join(x["classes"] for x in given.sort_by("block").to_pylist()), np.uint8)
                else:
                    place = np.minimum(np.searchsorted(seeds, words), len(seeds) - 1)
                    of = np.where(seeds[place] == words, seed_classes[place], classes).astype(np.uint8)
                beside = of[at].astype(np.int32)
                pairs = np.bincount(beside[:-1] * all_classes + beside[1:], minlength=all_classes ** 2)
                rows.append((-1, row["chunk"], b"", b"", b"", pairs.astype(np.int64).tobytes()))
                if sweep == sweeps:
                    continue  # only the likelihood is wanted
                moves = movable(words, of, sweep)[at]
                here, there = np.flatnonzero(moves[:-1]), np.flatnonzero(moves[1:])
                # A chunk's words times its classes fit 31 bits, which sort faster.
                key = np.concatenate([at[here] * (2 * all_classes) + beside[here + 1],
                                      at[there + 1] * (2 * all_classes) + (all_classes + beside[there])]).astype(np.int32)
                key, times = np.unique(key, return_counts=True)
                word, kind = np.divmod(key, np.int32(2 * all_classes))
                kinds = np.bincount(word, minlength=len(words)).astype(np.uint8)
                for block, a, b in block_spans(words, shift):
                    i, j = np.searchsorted(word, [a, b])
                    rows.append((block, row["chunk"], of[a:b].tobytes(), kinds[a:b].tobytes(),
                                 kind[i:j].astype(np.uint8).tobytes(), times[i:j].astype(np.uint32).tobytes()))
            types = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            columns = list(zip(*rows)) or [()] * 6
            return pa.table([pa.array(c, t) for c, t in zip(columns, types)],
                            names=["block", "chunk", "classes", "kinds", "beside", "times"])
        return count

    def chooser(between: np.ndarray, sweep: int):
        def choose(counts: pa.Table, listed: pa.Table) -> pa.Table:
            rows = counts.sort_by("chunk").to_pylist()
            read = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
            words, first, at = _distinct(listed, return_index=True, return_inverse=True)
            of = read("classes", np.uint8)[first].astype(np.int64)
            key = np.repeat(at, read("kinds", np.uint8)) * (2 * all_classes) + read("beside", np.uint8)
            key, place = np.unique(key, return_inverse=True)
            times = np.bincount(place, read("times", np.uint32))
            moves = np.flatnonzero(movable(words, of, sweep))
            word, kind = np.divmod(key, 2 * all_classes)
            new = of.astype(np.uint8)
            new[moves] = best_classes(of[moves], np.searchsorted(moves, word), kind, times, between, classes)
            cuts = np.cumsum([0] + [len(r["classes"]) for r in rows])
            block = rows[0]["block"]
            out = [(r["chunk"], block, new[at[a:b]].tobytes()) for r, a, b in zip(rows, cuts, cuts[1:])]
            out.append((-1, block, new.tobytes()))  # of the block's distinct words
            return pa.table([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int32(), pa.binary()])],
                            names=["chunk", "block", "classes"])
        return choose

    def listed_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(all_classes ** 2, np.int64)
        for batch in batches:
            for times in batch.column("times"):
                total += np.frombuffer(times.as_py(), np.int64)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair, pa.int32()), pa.array(total[pair])], names=["pair", "count"])

    given, best, kept = spark.createDataFrame([], _CLASSES), -np.inf, None
    for sweep in range(sweeps + 1):
        counted = (chunks.groupBy("chunk").cogroup(given.where("chunk >= 0").groupBy("chunk"))
                   .applyInArrow(counter(sweep), _BESIDE).persist(StorageLevel.DISK_ONLY))
        between = np.zeros(all_classes ** 2)
        pairs = (counted.where("block < 0").select("times").mapInArrow(listed_pairs, "pair int, count long")
                 .groupBy("pair").agg(F.sum("count").alias("count")).toPandas())  # at most one row for two classes
        between[pairs["pair"].to_numpy(int)] = pairs["count"]
        between = between.reshape(all_classes, all_classes)
        # The first counts are of seeds alone; any clustering of all words comes after them.
        reached = likelihood(between) if sweep else -np.inf
        if sweep and reached <= best:
            counted.unpersist()
            break
        best, kept = reached, (given, between)
        if sweep < sweeps:
            given = stored(counted.where("block >= 0").groupBy("block").cogroup(block_words.groupBy("block"))
                           .applyInArrow(chooser(between, sweep), _CLASSES), "word-classes")
        counted.unpersist()
        del counted
        free_shuffles(spark)

    def classed(found: pa.Table, listed: pa.Table) -> pa.Table:
        of = np.frombuffer(found["classes"][0].as_py(), np.uint8)
        return pa.table({"word": _distinct(listed).view(np.int64), "class": of.astype(np.int32)})
    words = kept[0].where("chunk < 0").groupBy("block").cogroup(block_words.groupBy("block"))
    return words.applyInArrow(classed, "word long, class int"), kept[1]
