"""Token ids of a corpus as ORC files that can be read in parallel and looked up by document.

ORC stores the ids with its integer run-length encoding, in stripes that tasks read
independently. Row indexes and Bloom filters on ``doc_id`` let a lookup skip the
stripes and row groups that cannot hold a document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.bpe import with_ids
from tally.llm.tables import running_total
from tally.llm.word_ids import WordIds

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class ByteBpe:
    """The ``tokenizers`` library's byte-level BPE, asked once for each distinct word.

    A text that holds a special token's name goes to the library whole.
    """

    def __init__(self, content: str, end: int):
        self.library = Tokenizer.from_str(content)
        self.end = np.array([end], "<u4")
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.words = WordIds(self._ask, joins_space=True)

    def _ask(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text and the end id."""
        whole = {i: np.array(self._ask([t])[0], "<u4") for i, t in enumerate(texts)
                 if any(s in t for s in self.special)}
        found = self.words.encode(["" if i in whole else t for i, t in enumerate(texts)])
        return [np.append(whole.get(i, ids), self.end) for i, ids in enumerate(found)]


@lru_cache(maxsize=4)
def _byte_bpe(content: str, end: int) -> ByteBpe:
    return ByteBpe(content, end)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id",
                      text: str = "text") -> None:
    """Write ``doc_id`` and ``ids`` of every document to new ORC files in ascending key order.

    ``tokenizer`` is the text of a byte-level tokenizer file; ``end_id`` follows each
    document. Null and empty texts hold the end id alone. Repeated keys stay side by
    side, null keys come first, and other columns are ignored. The text is
    shuffled rather than its ids, which are larger.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
              .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id"))
    encoded = with_ids(placed, lambda content: _byte_bpe(content, end_id), tokenizer)
    encoded.select("doc_id", "ids").write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of all documents, or of those named, found through the indexes."""
    rows = spark.read.schema("doc_id long, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(list(doc_ids)))


def token_spans(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each row of a token table.

    ``start`` counts the ids of all documents before it in ascending order; the checksum
    covers the ids as little-endian unsigned 32-bit integers.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)),
                 pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64())],
                names=["doc_id", "n_tokens", "ids_crc32"])

    rows = tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_crc32 long")
    return running_total(rows, ["doc_id", "n_tokens", "ids_crc32"], "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32")
