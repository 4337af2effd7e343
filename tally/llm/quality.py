"""Quality by weak supervision: rules vote or abstain, and their accuracies are estimated."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import stored
from tally.llm.texts import flat, mix, pieces, span_hashes, whole_windows, window_hashes, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_letters", "n_upper", "n_exclaimed", "n_stops")


def _byte_set(chars: str | range) -> np.ndarray:
    table = np.zeros(256, np.int8)
    table[[ord(c) for c in chars] if isinstance(chars, str) else list(chars)] = 1
    return table


_SYMBOLS, _EXCLAIMED, _STOPS = _byte_set("#*$%&|<>"), _byte_set("!"), _byte_set(".,;:?")
_UPPER = _byte_set(range(ord("A"), ord("Z") + 1))
# Letters and digits; characters beyond ASCII, which begin with these bytes, count too.
_LETTERS = _UPPER + _byte_set("abcdefghijklmnopqrstuvwxyz0123456789") + _byte_set(range(0xC0, 0x100))
_IN_WORD = 1 - _byte_set(" \t\n\r\x0b\x0c") - _byte_set(range(0x80, 0xC0))  # one for each code point


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` of every text of a string column; a null counts as empty."""
    texts = flat(column)
    data, offsets = texts
    found = words(texts)

    def in_text(table: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(table[data], out=total[1:])
        return np.diff(total[offsets])

    # Lines that hold a word, and those equal to an earlier one of the same text.
    breaks = np.flatnonzero(data == 0x0A)
    begin = np.union1d(offsets[:-1], breaks + 1)
    begin = begin[begin < len(data)]
    text_of_line = np.searchsorted(offsets, begin, side="right") - 1
    end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begin)], offsets[text_of_line + 1])
    full = np.searchsorted(found.start, end) > np.searchsorted(found.start, begin)
    begin, end, text_of_line = begin[full], end[full], text_of_line[full]
    lines = mix(span_hashes(data, begin, end) + mix(text_of_line))
    first = np.zeros(len(lines), bool)
    first[np.unique(lines, return_index=True)[1]] = True

    # Words in 3-word windows that their text holds twice or more.
    at, text_of_window = whole_windows(found.first)
    hashes = window_hashes(span_hashes(data, found.start, found.end))[at] if len(at) else np.zeros(0, np.uint64)
    _, back, times = np.unique(mix(hashes + mix(text_of_window)), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(found.start) + 1, np.int64)
    for i in range(3):
        repeated[at[times[back] > 1] + i + 1] = 1
    repeated = np.cumsum(repeated)

    n = len(column)
    return {
        "n_words": np.diff(found.first), "word_chars": in_text(_IN_WORD), "n_symbols": in_text(_SYMBOLS),
        "n_dup_lines": np.bincount(text_of_line[~first], minlength=n),
        "n_repeat_words": np.diff(repeated[found.first]),
        "n_lines": np.bincount(text_of_line, minlength=n), "n_letters": in_text(_LETTERS),
        "n_upper": in_text(_UPPER), "n_exclaimed": in_text(_EXCLAIMED), "n_stops": in_text(_STOPS)}


class Rule(NamedTuple):
    """Votes that a text is poor where ``poor`` holds, and abstains elsewhere."""
    name: str
    poor: Column


def default_rules() -> list[Rule]:
    """Rules on ``COUNTS``. Several look at the same fault from different sides."""
    words = F.greatest("n_words", F.lit(1))
    per_word = lambda count: F.col(count) / words
    return [
        Rule("short", F.col("n_words") < 30),
        Rule("word_length", ~per_word("word_chars").between(2.5, 12)),
        Rule("symbols", per_word("n_symbols") > 0.1),
        Rule("other_signs", (F.col("word_chars") - F.col("n_letters")) / words > 0.38),
        Rule("repeated_lines", (F.col("n_dup_lines") > 2) & (F.col("n_dup_lines") > 0.3 * F.col("n_lines"))),
        Rule("some_repeated_words", per_word("n_repeat_words") > 0.3),
        Rule("many_repeated_words", per_word("n_repeat_words") > 0.5),
        Rule("capitals", F.col("n_upper") > 0.3 * F.col("n_letters")),
        Rule("exclamations", per_word("n_exclaimed") > 0.1),
        Rule("stops", ~per_word("n_stops").between(0.02, 0.5)),
    ]


def fit_label_model(votes: np.ndarray, weights: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good quality for each vote pattern, and how often each rule votes.

    ``votes`` has a row per distinct pattern and a column per rule: 1 votes poor, 0
    abstains; ``weights`` counts the documents of each pattern. Expectation-maximisation
    starts from "poor where any rule votes" and estimates each rule's share of votes
    among good and among poor documents (the two rows of the second result). Given the
    class, rules count as independent. A rule is trusted to vote on at most 5% of good
    documents and on at least 5% of poor ones, which keeps the classes from swapping.
    """
    quality = np.where(votes.any(1), 0.1, 0.99)
    rates = np.zeros((2, votes.shape[1]))
    for _ in range(rounds):
        good, poor = weights * quality, weights * (1 - quality)
        rates = np.stack([np.clip(good @ votes / (good.sum() + 1), 1e-4, 0.05),
                          np.clip((poor @ votes + 0.5) / (poor.sum() + 1), 0.05, 0.95)])
        share = (good.sum() + 1) / (weights.sum() + 2)
        odds = np.log(share / (1 - share)) + votes @ np.log(rates[0] / rates[1]) \
            + (1 - votes) @ np.log((1 - rates[0]) / (1 - rates[1]))
        before, quality = quality, 1 / (1 + np.exp(-odds))
        if np.abs(before - quality).max(initial=0) < 1e-6:
            break
    return quality, rates


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  rules: Sequence[Rule] | None = None, threshold: float = 0.5) -> DataFrame:
    """``key``, ``COUNTS``, ``quality`` (posterior probability) and ``good`` of every document.

    Counts cover whole texts; null and empty texts have zeros. The label model sees the
    number of documents with each vote pattern, at most 2 to the number of rules,
    however many documents there are. Repeated rows stay; other columns are not read.
    """
    rules = default_rules() if rules is None else list(rules)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                counts = text_counts(piece.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("key"), *[pa.array(counts[c].astype(np.int64)) for c in COUNTS]],
                    names=["key", *COUNTS])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    pattern = sum((F.when(rule.poor, 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0))
    counted = stored(rows.mapInArrow(count, schema).withColumn("pattern", pattern), "text-counts")
    found = counted.groupBy("pattern").count().toPandas()
    patterns = found["pattern"].to_numpy(np.int64)
    votes = patterns[:, None] >> np.arange(len(rules)) & 1
    probability, _ = fit_label_model(votes, found["count"].to_numpy(float))
    table = docs.sparkSession.createDataFrame(
        [(int(p), float(q)) for p, q in zip(patterns, probability)], "pattern int, quality double")
    return (counted.join(F.broadcast(table), "pattern")  # at most 2 ** len(rules) rows
            .select(F.col("key").alias(key), *COUNTS, "quality", (F.col("quality") >= threshold).alias("good")))
