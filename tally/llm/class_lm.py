"""Language-model scores from word classes found by exchange clustering.

A word's probability is that of its class after the class before, times that of the
word within its class. Words are known by 64-bit hashes with A-Z read as a-z, and each
text ends with an end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import stored
from tally.llm.texts import flat, pieces, span_hashes, words
from tally.llm.word_classes import cluster_words, code_chunks, spread_chunks, token_places

HEAD_WORDS = 1 << 17      # most frequent words, sent to every task with their counts
SEED_WORDS = 1024         # of these, the ones clustered first, from which all words find classes
CLASSES = 48
COUNTED_WORDS = 1 << 20   # words of chunks whose counts a task adds up before it sends them
_END = np.uint64(1)       # stands for the end token; no word hashes to it but by chance
_LATER = 255              # in place of the class of a word that a join looks up


def text_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of all texts, ends included, and where each text begins."""
    texts = flat(column)
    found = words(texts)
    hashes = span_hashes(texts.data, found.start, found.end, lower=True)
    return np.insert(hashes, found.first[1:], _END), found.first + np.arange(len(found.first))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Class of each word from the square matrix of neighbour counts.

    The last two words keep classes of their own. Each sweep takes the words in turn and
    moves each to the class that raises the likelihood of the pairs most, until no word moves.
    """
    f = lambda x: x * np.log(np.maximum(x, 1))
    size, total = len(pairs), classes + 2
    pairs = pairs.astype(float)
    of = np.arange(size) % classes
    of[-2:] = classes, classes + 1
    member = np.eye(total)[of]
    after, before = pairs @ member, pairs.T @ member
    between = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for w in range(size - 2):
            old, own = of[w], pairs[w, w]
            between[old] -= after[w]
            between[:, old] -= before[w]
            between[old, old] += own
            out, into = after[w].copy(), before[w].copy()
            out[old] -= own
            into[old] -= own
            rows, columns = between.sum(1) + into, between.sum(0) + out
            gain = (f(between + out) - f(between)).sum(1) + (f(between.T + into) - f(between.T)).sum(1)
            same = np.diag(between)
            gain += f(same + out + into + own) - f(same + out) - f(same + into) + f(same)
            gain -= f(rows + out.sum() + own) - f(rows) + f(columns + into.sum() + own) - f(columns)
            new = int(np.argmax(gain[:classes]))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            between[new] += out
            between[:, new] += into
            between[new, new] += own
            if new != old:
                moved += 1
                of[w] = new
                for side, counts in ((after, pairs[:, w]), (before, pairs[w])):
                    side[:, old] -= counts
                    side[:, new] += counts
        if not moved:
            break
    return of


class ClassModel(NamedTuple):
    """What it takes to score texts. Arrays follow ``head``, which is sorted."""
    head: np.ndarray          # hashes of frequent words and the end token
    count: np.ndarray         # their counts
    word_class: np.ndarray    # their classes
    emission: np.ndarray      # log10 chance of a word in each class, without the part of its count
    transition: np.ndarray    # log10 chance of a class (column) after another (row)
    unseen: int               # class of words that training did not see
    table: DataFrame          # ``word``, ``count`` and ``class`` of all words; tasks do without


class WordCounts(NamedTuple):
    """``table`` has ``word`` (hash) and ``count`` of all words, ends included; ``chunks`` the coded texts."""
    table: DataFrame
    tokens: int
    types: int
    places: int               # sum of the number of different words of each chunk
    chunks: DataFrame


def count_words(docs: DataFrame, text: str = "text") -> WordCounts:
    """Exact counts of all tokens in ``docs``, whose texts are read and coded once."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from code_chunks((text_tokens(piece.column("text"))[0] for batch in batches for piece in pieces(batch)), _END)

    def added(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        word, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        times = np.concatenate([t for _, t in held])
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(np.bincount(place, times).astype(np.int64)),
                                           pa.array(np.bincount(place))], names=["word", "count", "places"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                word = np.frombuffer(row["words"], np.int64)
                held.append((word, np.bincount(token_places(row["tokens"])[1:], minlength=len(word))))
                size += len(word)
                if size >= COUNTED_WORDS:
                    yield added(held)
                    held, size = [], 0
        if held:
            yield added(held)

    chunks = spread_chunks(docs.select(F.col(text).alias("text")).mapInArrow(code, "words binary, tokens binary"))
    counted = chunks.select("words", "tokens").mapInArrow(count, "word long, count long, places long")
    table = stored(counted.groupBy("word").agg(F.sum("count").alias("count"), F.sum("places").alias("places")), "word-counts")
    tokens, types, places = table.agg(F.sum("count"), F.count(F.lit(1)), F.sum("places")).first()
    return WordCounts(table.drop("places"), tokens or 0, types, places or 0, chunks)


def fit_class_model(counts: WordCounts) -> ClassModel:
    """Classes and smoothed chances from the texts that ``counts`` holds.

    The most frequent words are clustered first; from their classes all words find theirs.
    """
    top = counts.table.where(F.col("word") != int(_END)).orderBy(F.desc("count"), "word").limit(HEAD_WORDS).toPandas()
    ends = counts.table.where(F.col("word") == int(_END)).toPandas()
    head = np.append(top["word"].to_numpy(np.int64).view(np.uint64), _END)
    count = np.append(top["count"].to_numpy(np.int64), ends["count"].sum())
    clustered = min(SEED_WORDS, len(top))
    place = np.full(len(head), clustered)      # all other words
    place[:clustered], place[-1] = np.arange(clustered), clustered + 1
    order = np.argsort(head)
    head, count, place, size = head[order], count[order], place[order], clustered + 2

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], np.uint64)
                at = np.minimum(np.searchsorted(head, words), len(head) - 1)
                word = np.where(head[at] == words, place[at], clustered)[token_places(row["tokens"])]
                total += np.bincount(word[:-1] * size + word[1:], minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "count"])

    found = (counts.chunks.select("words", "tokens").mapInArrow(neighbours, "pair long, count long")
             .groupBy("pair").agg(F.sum("count").alias("count")).toPandas())  # at most size * size rows
    pairs = np.zeros(size * size, np.int64)
    pairs[found["pair"].to_numpy(np.int64)] = found["count"]
    pairs = pairs.reshape(size, size)
    of = exchange_classes(pairs, CLASSES)[place]
    seeds = place != clustered

    found, between = cluster_words(counts.chunks, counts.types, counts.places, _END, head[seeds], of[seeds], CLASSES)
    table = stored(counts.table.join(found, "word"), "classed-words")
    transition = np.log10((between + 1) / (between.sum(1, keepdims=True) + len(between)))
    size = np.ones(CLASSES + 2)
    for row in table.groupBy("class").agg((F.sum("count") + F.count(F.lit(1))).alias("size")).collect():
        size[row["class"]] += row["size"]
    frequent = table.join(F.broadcast(counts.table.sparkSession.createDataFrame(
        pa.table({"word": head.view(np.int64)}))), "word").select("word", "class").toPandas()  # at most HEAD_WORDS
    word_class = np.full(len(head), CLASSES)
    word_class[np.searchsorted(head, frequent["word"].to_numpy(np.int64).view(np.uint64))] = frequent["class"]
    word_class[head == _END] = CLASSES + 1
    return ClassModel(head, count, word_class, -np.log10(size), transition, CLASSES, table)


def score_texts(docs: DataFrame, model: ClassModel, counts: WordCounts, text: str = "text",
                keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each text.

    ``score`` is the class model's log10 probability of the whole text, ``base_score``
    that of single words with one added to each count; ``n_known`` counts tokens that
    training saw. Null and empty texts hold the end token alone; repeated rows stay.
    Frequent words are scored where the text is read. The others, none of which is
    frequent, get count and class from the full table by a join, and with them the
    chances of the classes on both sides.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model._replace(table=None))  # bounded by HEAD_WORDS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = broadcast.value
        log_count = np.log10(m.count + 1)
        for batch in batches:
            for piece in pieces(batch):
                tokens, first = text_tokens(piece.column("text"))
                at = np.minimum(np.searchsorted(m.head, tokens), len(m.head) - 1)
                known = m.head[at] == tokens
                word_class = np.where(known, m.word_class[at], _LATER)
                before = np.append(m.word_class[np.searchsorted(m.head, _END)], word_class[:-1])
                after = np.append(word_class[1:], _LATER)
                single = np.where(known, log_count[at], 0)
                both = known & (before != _LATER)
                chance = single + np.where(known, m.emission[m.word_class[at]], 0)
                chance[both] += m.transition[before[both], word_class[both]]
                in_text = lambda x: np.add.reduceat(x, first[:-1])
                rare = np.flatnonzero(~known)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array(np.diff(first)), pa.array(in_text((known & (m.count[at] > 0)).astype(np.int64))),
                     pa.array(in_text(single)), pa.array(in_text(chance)),
                     *[pa.ListArray.from_arrays(np.searchsorted(rare, first).astype(np.int32), x)
                       for x in (tokens[rare].view(np.int64), before[rare] * 256 + after[rare])]],
                    names=["id", "n_tokens", "known", "single", "chance", "rare", "beside"])

    kept = F.struct(*[F.col(c) for c in keep])
    rows = docs.select(kept.alias("id"), F.col(text).alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, known long, single double, "
              "chance double, rare array<long>, beside array<long>")
    scored = stored(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "head-scores")
    chances = lambda x: F.lit([float(v) for v in np.ravel(x)])
    log_count = F.log10(F.coalesce("count", F.lit(0)) + 1)
    of, before, after = F.coalesce("class", F.lit(model.unseen)), F.shiftright("beside", 8), F.col("beside") % 256
    step = lambda a, b: F.get(chances(model.transition), (a * len(model.transition) + b).cast("int"))
    in_order = Window.partitionBy("row").orderBy("at")
    looked_up = (scored.select("row", F.posexplode(F.arrays_zip("rare", "beside")).alias("at", "x"))
                 .select("row", "at", F.col("x.rare").alias("word"), F.col("x.beside").alias("beside"))
                 .join(model.table, "word", "left")
                 # What follows from these columns is worked out once they are back with their text.
                 .select("row", "at", "beside", of.alias("of"), "count")
                 .withColumn("before", F.when(before == _LATER, F.lag("of").over(in_order)).otherwise(before))
                 .withColumn("chance", F.get(chances(model.emission), F.col("of")) + step(F.col("before"), F.col("of"))
                             + F.when(after == _LATER, 0.0).otherwise(step(F.col("of"), after)))
                 .groupBy("row").agg(F.count("count").alias("more"), F.sum(log_count).alias("log"), F.sum("chance").alias("rare_chance")))
    log = F.coalesce("log", F.lit(0.0))
    smoothing = float(np.log10(counts.tokens + counts.types + 1))
    return scored.join(looked_up, "row", "left").select(
        *[F.col("id")[c].alias(c) for c in keep], "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("single") + log - F.col("n_tokens") * smoothing).alias("base_score"),
        (F.col("chance") + log + F.coalesce("rare_chance", F.lit(0.0))).alias("score"))


def perplexity(score: Column, n_tokens: Column) -> Column:
    """Perplexity per token from a log10 probability."""
    return F.pow(F.lit(10.0), -score / n_tokens)
