"""Token ids of many texts at once: each distinct word is encoded once and looked up after.

Tokenizers cut a text into words and encode each on its own, so a word's ids are the
same everywhere. Cutting, hashing and lookup work on arrays over many texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np

from tally.llm.chars import char_ranges
from tally.llm.texts import hash_spans, mix

MAX_KNOWN_WORDS = 2_000_000
CHARS_AT_ONCE = 1 << 20
SPACE, LETTER, NUMBER, OTHER = range(4)
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


@lru_cache(maxsize=1)
def char_kinds() -> np.ndarray:
    """Kind of every code point: white space, letter, number or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, members in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        for first, last in char_ranges(members):
            kinds[first:last + 1] = kind
    return kinds


@lru_cache(maxsize=1)
def _char_codes() -> np.ndarray:
    return mix(np.arange(1, 0x110001))


def word_starts(chars: np.ndarray, begin: np.ndarray, joins_space: bool) -> np.ndarray:
    """Whether a word starts at each character of texts that begin at ``begin``.

    Words are runs of one kind of character, or an apostrophe with s, t, m, d, re, ve
    or ll. With ``joins_space``, a space belongs to the word behind it and numbers are
    runs; otherwise each digit is a word. One more element stands for the end.
    """
    kind = char_kinds()[chars]
    edge = np.zeros(len(chars) + 1, bool)
    edge[begin] = edge[-1] = True
    start = edge.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    if joins_space:
        # The last of several spaces before a word stands apart, or joins the word if plain.
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:-1]) if len(chars) else []
        start[last] = True
        start[np.asarray(last, int)[chars[last] == 0x20] + 1] = False
    else:
        start[:-1] |= kind == NUMBER
    at = np.flatnonzero(start[:-1] & (chars == ord("'")))
    padded, edges = np.append(chars, [0, 0, 0]), np.append(edge, [True, True])
    for letters in _CONTRACTIONS:
        same = ~edges[at + 1] & (padded[at + 1] == ord(letters[0]))
        if len(letters) == 2:
            same &= ~edges[at + 2] & (padded[at + 2] == ord(letters[1]))
        start[at[same] + 1] = False
        start[at[same] + 1 + len(letters)] = True
    return start


class WordIds:
    """Encodes lists of texts with ``encode_words``, which gives the ids of distinct words."""

    def __init__(self, encode_words: Callable[[list[str]], Sequence[Sequence[int]]], joins_space: bool):
        self.encode_words, self.joins_space = encode_words, joins_space
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)    # sorted hashes
        self.entry = np.zeros(0, np.int64)     # their places in ``bounds``
        self.ids, self.bounds = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self.encode_words(words)
        at = np.searchsorted(self.known, hashes)
        self.entry = np.insert(self.entry, at, np.arange(len(words)) + len(self.bounds) - 1)
        self.known = np.insert(self.known, at, hashes)
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum([len(ids) for ids in found]))
        self.ids = np.append(self.ids, np.concatenate([np.asarray(ids, "<u4") for ids in found]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        joined = "".join(texts)
        chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        begin = np.cumsum([0, *map(len, texts)])
        edges = np.flatnonzero(word_starts(chars, begin, self.joins_space))
        start, end = edges[:-1], edges[1:]
        if not self.joins_space and len(start):
            full = char_kinds()[chars[start]] != SPACE
            start, end = start[full], end[full]
        if not len(start):
            return [np.zeros(0, "<u4") for _ in texts]
        word, where, back = np.unique(hash_spans(_char_codes()[chars], start, end),
                                      return_index=True, return_inverse=True)
        if len(self.known) > MAX_KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.known, word)
        new = np.ones(len(word), bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != word[at < len(self.known)]
        if new.any():
            self._learn(word[new], [joined[a:b] for a, b in zip(start[where[new]], end[where[new]])])
            at = np.searchsorted(self.known, word)
        entry = self.entry[at][back]
        first, count = self.bounds[entry], self.bounds[entry + 1] - self.bounds[entry]
        total = np.append(0, np.cumsum(count))
        ids = self.ids[np.repeat(first - total[:-1], count) + np.arange(total[-1])]
        cuts = total[np.searchsorted(start, begin)]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


def encode_all(encoder, texts: Iterator[str | None]) -> Iterator[np.ndarray]:
    """Ids of each text in order, ``CHARS_AT_ONCE`` characters at a time."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(text or "")
        size += len(waiting[-1])
        if size >= CHARS_AT_ONCE:
            yield from encoder.encode(waiting)
            waiting, size = [], 0
    if waiting:
        yield from encoder.encode(waiting)
