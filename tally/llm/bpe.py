"""Byte-pair encoding of texts with a given vocabulary of merges, and decoding.

Reads tokenizer files with word ends (``end_of_word_suffix``) and gives the ids that
the ``tokenizers`` library gives for them. The text is put in NFC, white space
becomes single spaces, letters become lower case, and words, single digits and runs of
other signs are encoded on their own.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.texts import pieces
from tally.llm.word_ids import WordIds

_NO_RANK = 1 << 30
_PIECE = 1 << 18  # bytes of text encoded at once


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; other bytes take the characters
    from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.ranks = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: token for token, i in [*self.ids.items(), *self.special.items()]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._letters = byte_letters()
        self._words = WordIds(lambda words: [self._encode_word(w) for w in words], joins_space=False)

    def merge(self, parts: list[str]) -> list[str]:
        """Merge neighbouring parts, lowest rank first and leftmost among equals.

        ``bounds`` holds where each part begins and ``ranks`` the rank of each part
        with its right neighbour, side by side. A merge deletes one boundary and
        refreshes the ranks on both sides of the new part; words are short, so scanning
        all ranks for the lowest is cheaper than keeping a queue.
        """
        text, bounds = "".join(parts), [0]
        for part in parts:
            bounds.append(bounds[-1] + len(part))

        def rank(i: int) -> int:
            if i < 0 or i + 2 >= len(bounds):
                return _NO_RANK
            a, b, c = bounds[i:i + 3]
            return self.ranks.get((text[a:b], text[b:c]), _NO_RANK)

        ranks = [rank(i) for i in range(len(parts))]
        while (lowest := min(ranks)) < _NO_RANK:
            i = ranks.index(lowest)
            del bounds[i + 1], ranks[i + 1]
            ranks[i] = rank(i)
            if i:
                ranks[i - 1] = rank(i - 1)
        return [text[a:b] for a, b in zip(bounds, bounds[1:])]

    def _encode_word(self, word: str) -> list[int]:
        letters = [self._letters[b] for b in word.encode("utf-8")]
        letters[-1] += self.suffix
        return [self.ids[t] for t in self.merge(letters)]

    @staticmethod
    def _normal(text: str) -> str:
        text = text if text.isascii() else unicodedata.normalize("NFC", text)
        # A capital sigma at a word's end has a lower form of its own in str.lower() only.
        return text.lower() if "Σ" not in text else "".join(map(str.lower, text))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts as unsigned 32-bit integers.

        The name of a special token in a text becomes its id, as in the library.
        """
        parts = [self._special.split(text) for text in texts]
        found = iter(self._words.encode([self._normal(p) for part in parts for p in part[::2]]))
        out = []
        for part in parts:
            ids = [next(found)]
            for name in part[1::2]:
                ids += [np.array([self.special[name]], "<u4"), next(found)]
            out.append(ids[0] if len(ids) == 1 else np.concatenate(ids))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Tokens of ``ids`` with single spaces between; word ends stay marked.

        That is what the library returns for files that name no decoder.
        """
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))

    def words(self, ids: np.ndarray) -> str:
        """Readable text of ``ids``: bytes restored, a space after each word end."""
        byte = {c: b for b, c in enumerate(self._letters)}
        end = self.suffix
        return b"".join(bytes(byte[c] for c in token.removesuffix(end)) + b" " * token.endswith(end)
                        for token in map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace").rstrip()


@lru_cache(maxsize=4)
def word_bpe(content: str) -> WordBpe:
    """From the text of a tokenizer file; each Python worker parses it once."""
    return WordBpe(json.loads(content))


def read_tokenizer(path: str) -> str:
    """Text of a tokenizer file, read in the driver and sent to the tasks with the code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text in a new column ``ids`` (array of int).

    ``tokenizer`` is the text of a tokenizer file. Null and empty texts have no ids.
    All rows and columns stay; a column already called ``ids`` is replaced.
    """
    return with_ids(docs, word_bpe, tokenizer, text, ids)


def with_ids(docs: DataFrame, load: Callable, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the ids that the encoder ``load(tokenizer)`` gives each text; see ``encode_documents``."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a file of a few MB

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load(content.value)
        for batch in batches:
            # One small result per piece, so that the ids of a whole batch are never held at once.
            for piece in pieces(pa.RecordBatch.from_arrays([batch], names=["text"]), max_bytes=_PIECE):
                rows = encoder.encode([t or "" for t in piece.column("text").to_pylist()])
                yield pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32),
                                               np.concatenate(rows).view(np.int32))

    return docs.withColumn(ids, encode(text))
