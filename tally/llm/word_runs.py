"""Periodic runs of words, found from the Lyndon arrays of a text under two orders.

A run is a stretch of words that repeats with a fixed period at least twice and ends
where the repetition does. Every run holds a Lyndon word as long as its period, and that
word is the longest Lyndon word at its place, under the order of the words or under the
reverse one. So the two arrays of longest Lyndon words name all places and periods to
test, two per word; how far each repeats follows from the longest common extensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.texts import flat, mix, pieces, span_hashes, whole_windows, window_hashes, words

MIN_WORDS = 12

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of ``codes``.

    This is the first phase of Baier's suffix sorting. Places are grouped by first word;
    groups are taken from the highest down. Each place of the group at hand extends the
    nearest place before it that is in a lower group, and places extended equally often
    move to a new group just above their old one. When all groups are done, the word that
    all places of a group have in common is their longest Lyndon word. Takes linear time.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    values, rank = np.unique(codes, return_inverse=True)
    order = np.argsort(rank, kind="stable")
    members = [part.tolist() for part in np.split(order, np.cumsum(np.bincount(rank))[:-1])]
    group = rank.tolist()
    below, above = list(range(-1, len(values) - 1)), list(range(1, len(values) + 1))
    # Places whose group is not done yet, linked in text order; -1 and n stand for the ends.
    left, right = [*range(-1, n)], [*range(1, n + 1), 0]
    length = [1] * n
    current = len(values) - 1
    while current >= 0:
        extended, times = [], []
        step = 0
        for i in members[current]:
            if group[i] != current:
                continue
            step = length[i]
            before, behind = left[i], right[i]
            right[before], left[behind] = behind, before
            if before < 0:
                continue
            if extended and extended[-1] == before:
                times[-1] += 1
            else:
                extended.append(before)
                times.append(1)
        members[current] = None
        # The most often extended go highest; places of one old group stay together.
        moved: dict[tuple[int, int], int] = {}
        for i, count in sorted(zip(extended, times), key=lambda pair: -pair[1]):
            old = group[i]
            new = moved.get((old, count))
            if new is None:
                new = moved[old, count] = len(members)
                members.append([])
                higher = above[old]
                below.append(old)
                above.append(higher)
                below[higher] = above[old] = new
            members[new].append(i)
            group[i] = new
            length[i] += count * step
        current = below[current]
    return np.array(length)


class Extensions:
    """Longest common extensions between places of ``codes``.

    Stretches of 1, 2, 4, ... words have numbers that are equal only for equal stretches,
    up to the longest power of two that occurs twice.
    """

    def __init__(self, codes: np.ndarray):
        self.names = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
        while True:
            last, half = self.names[-1], 1 << (len(self.names) - 1)
            if len(last) <= half:
                break
            pairs = last[:-half].astype(np.int64) * (len(codes) + 1) + last[half:]
            different, name = np.unique(pairs, return_inverse=True)
            if len(different) == len(pairs):
                break
            self.names.append(name.astype(np.int32))

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, for ``a`` < ``b``."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            name = self.names[k]
            inside = np.flatnonzero(b + total < len(name))
            same = inside[name[a[inside] + total[inside]] == name[b[inside] + total[inside]]]
            total[same] += 1 << k
        return total

    def back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, for ``a`` < ``b``."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            name, size = self.names[k], 1 << k
            inside = np.flatnonzero(a - total >= size)
            same = inside[name[a[inside] - total[inside] - size] == name[b[inside] - total[inside] - size]]
            total[same] += size
        return total


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``codes`` with ``min_words`` or more, sorted."""
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    extensions, at, found = Extensions(codes), np.arange(len(codes)), []
    for ordered in (codes, codes.max() - codes):
        period = lyndon_lengths(ordered)
        inside = at + period < len(codes)
        start, root = at[inside], period[inside]
        before = extensions.back(start, start + root)
        length = before + root + extensions.ahead(start, start + root)
        good = length >= np.maximum(min_words, 2 * root)
        found.append(np.stack([start - before, length, root], 1)[good])
    rows = np.unique(np.concatenate(found), axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def text_runs(column: pa.Array, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Runs of all texts of ``column`` as rows (start, length, period), and the text of each.

    Both halves of a run, its first ``length - period`` words and its last, are equal and have
    at least half of ``min_words`` words. So a run only has words that stand in a stretch of
    that many words which the text repeats; the others need no sorting.
    """
    texts = flat(column)
    found = words(texts)
    hashes = span_hashes(texts.data, found.start, found.end)
    half = (min_words + 1) // 2
    at, text = whole_windows(found.first, half)
    if not len(at):
        return np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
    windows = mix(window_hashes(hashes, half)[at] + mix(text + 1))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = at[np.unique(np.concatenate([order[1:][same], order[:-1][same]]))]
    open_at = np.zeros(len(hashes) + 1, np.int64)
    open_at[repeated] += 1
    open_at[repeated + half] -= 1
    word = np.flatnonzero(np.cumsum(open_at)[:-1] > 0)
    if not len(word):
        return np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
    of = np.searchsorted(found.first, word, side="right") - 1
    new = np.append(False, (word[1:] != word[:-1] + 1) | (of[1:] != of[:-1]))
    # All stretches are searched as one; a code of its own before each keeps them apart.
    place = np.arange(len(word)) + np.cumsum(new)
    codes = np.full(place[-1] + 1, -1, np.int64)
    codes[place] = np.unique(hashes[word], return_inverse=True)[1]
    gaps = codes < 0
    codes[gaps] = codes.max() + 1 + np.arange(gaps.sum())
    runs = find_runs(codes, min_words)
    first = np.searchsorted(place, runs[:, 0])
    of = of[first]
    runs[:, 0] = word[first] - found.first[of]
    return runs, of


def _collapsed(text: str, runs: np.ndarray) -> str:
    kept = text.encode("utf-8").split()
    if len(runs):
        open_at = np.zeros(len(kept) + 1, np.int64)
        np.add.at(open_at, runs[:, 0] + runs[:, 2], 1)
        np.add.at(open_at, runs[:, 0] + runs[:, 1], -1)
        kept = [kept[i] for i in np.flatnonzero(np.cumsum(open_at)[:-1] == 0)]
    return b" ".join(kept).decode("utf-8")


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` (the text with each run cut to one period) per row.

    ``runs`` holds every run of ``min_words`` words or more, with its first word (from 0), its
    length and its period in words, by start and then period. Words compare exactly. The
    collapsed text has one space between words. A text that is null or has no word gives no
    runs and an empty text. Repeated rows and null keys stay; other columns are not read.

    Texts never meet, so nothing is shuffled. Memory follows the longest text.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found, of = text_runs(piece.column("text"), min_words)
                bounds = np.searchsorted(of, np.arange(len(piece) + 1))
                left = [_collapsed(t.as_py() or "", found[a:b])
                        for t, a, b in zip(piece.column("text"), bounds, bounds[1:])]
                fields = [pa.array(found[:, i]) for i in range(3)]
                runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([piece.column("key"), runs, pa.array(left, pa.string())],
                                                 names=["key", "runs", "collapsed"])

    key_type = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(search, f"key {key_type}, runs {RUNS}, collapsed string").withColumnRenamed("key", key)
