"""Corpus jobs over a folder of tables (``documents``, ``embeddings``, ``pages``).

Each job reads ``<folder>/<table>.parquet`` whole, applies an operator of this package
and returns one summary row per input row, except the search.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import bpe, class_lm, language_id, line_dedup, mixing, ngram_join, quality, super_minhash, token_files
from tally.llm import topk_search, url_filter
from tally.llm.word_ids import encode_all
from tally.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors, by whole-number inner product, of each hundredth vector."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", topk_search.scaled(F.col("embedding")).alias("vector"))
    return topk_search.top_k_search(vectors, F.col("vec_id") % 100 == 0)


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Basic text counts, and whether a document passes them and the voting rules."""
    judged = quality.judge_quality(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def drop_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that a large share of their source repeats."""
    docs = _table(spark, folder, "documents")
    lines = lambda text: F.size(F.split(text, "\n"))
    return (line_dedup.drop_boilerplate(docs.select("doc_id", "source", "text", lines("text").alias("n_lines")))
            .select("doc_id", "source", "n_lines", lines("text").alias("n_left"), "text"))


def write_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token files; where each stands in them, and a checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_spans(token_files.read_token_files(spark, path))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's word-level ids and of the text decoded from them."""
    tokenizer = spark.sparkContext.broadcast(tokenizer_file("word_bpe_49k.json"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.word_bpe(tokenizer.value)
        sha256 = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for ids in encode_all(coder, (t.as_py() for t in batch.column("text"))):
                counts.append(len(ids))
                ids_digests.append(sha256(ids))
                text_digests.append(sha256(coder.decode(ids).encode("utf-8")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _table(spark, folder, "documents").select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def remainder(key: str, divisor: int) -> Column:
    """``crc32`` of a key's text modulo ``divisor``; -1 for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor, F.lit(-1))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    model = language_id.train_language_model(docs, ~held_out)
    return language_id.label_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a model of six sevenths of them."""
    held_out = remainder("doc_id", 7) == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counts = class_lm.count_words(docs.where(~held_out))
    scored = class_lm.score_texts(docs, class_lm.fit_class_model(counts), counts)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(counts.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that near-equal sets of three-word shingles connect."""
    return ngram_join.near_copies(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that links of 85% shared three-word shingles connect, and the one to keep of each group."""
    groups = super_minhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
