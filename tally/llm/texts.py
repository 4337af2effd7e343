"""Whole texts of an Arrow column as one flat byte array, with their words and hashes.

Words are runs of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``),
which is also how ``bytes.split()`` cuts. Everything works on arrays over many texts
at once; ``pieces`` keeps those arrays small whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PIECE_BYTES = 1 << 20

_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


def pieces(batch: pa.RecordBatch, column: str = "text",
           max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``max_bytes`` of text each; a text is never cut."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // max_bytes)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(batch)]):
        if b > a:
            yield batch.slice(a, b - a)


class Texts(NamedTuple):
    """UTF-8 bytes of all texts in a row; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    data: np.ndarray
    offsets: np.ndarray


def flat(column: pa.Array) -> Texts:
    """The texts of a string column without copying each; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


class Words(NamedTuple):
    """Byte spans of all words; text ``i`` has words ``first[i]`` to ``first[i + 1] - 1``."""
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def words(texts: Texts) -> Words:
    data, offsets = texts
    inside = _NOT_SPACE[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; one-to-one."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; a process keeps only as many as usual pieces need."""
    if len(_powers[base]) < n:
        usual = PIECE_BYTES * 5 // 4
        grown = np.full(max(n, usual), base, np.uint64)
        grown[0] = 1
        np.cumprod(grown, out=grown)
        if n > usual:
            return grown[:n]
        _powers[base] = grown
    return _powers[base][:n]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """64-bit hash of each span of ``data``; equal bytes hash alike wherever they stand.

    ``lower`` reads A-Z as a-z. Prefix sums of a polynomial in the byte position make
    the cost independent of the number and overlap of spans.
    """
    return hash_spans((_LOWER_CODES if lower else _BYTE_CODES)[data], start, end)


def hash_spans(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``span_hashes`` of items whose 64-bit ``codes`` are given."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes)), out=total[1:])
    inverse = _powers_of(pow(_BASE, -1, 1 << 64), len(codes) + 1)
    return mix((total[end] - total[start]) * inverse[start])


def window_hashes(hashes: np.ndarray, size: int = 3) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring items (runs may cross texts)."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out + hashes[i:i + n]) * np.uint64(_BASE)
    return mix(out)


def whole_windows(first: np.ndarray, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Start of each run of ``size`` words that stays within one text, and that text."""
    count = np.maximum(0, np.diff(first) - size + 1)
    text = np.repeat(np.arange(len(count)), count)
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) \
        + np.repeat(first[:-1], count), text
