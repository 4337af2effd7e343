"""Allow or block pages by their URLs: rules first, then a learned model."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
BUCKETS = 1 << 14


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z as a-z."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, or null.

    A rule is a host and a path. It fits its host and all subdomains where the
    path starts with the rule's. Of equally long rules the first wins.
    """
    found = []
    for i in sorted(range(len(rules)), key=lambda i: -len(rules[i][0])):
        rule_host, slash, rule_path = rules[i][0].partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) \
            & F.startswith(path, F.lit(slash + rule_path))
        found.append(F.when(fits, F.struct(F.lit(rules[i][0]).alias("rule"), F.lit(rules[i][1]).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule: string, verdict: string>"))


def labelled_urls() -> pd.DataFrame:
    """The small training table shipped beside this module: ``url`` and ``block`` (0 or 1)."""
    with resources.files(__package__).joinpath("labelled_urls.csv").open() as rows:
        return pd.read_csv(rows)


def _features(host: str, path: str) -> np.ndarray:
    """Buckets of the 3- to 5-character runs of host and path, each once."""
    grams = {part + text[i:i + n] for part, text in (("h", f"^{host}$"), ("p", f"{path.lower()}$"))
             for n in (3, 4, 5) for i in range(len(text) - n + 1)}
    return np.array(sorted({zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams}), np.int64)


class UrlModel:
    """Logistic regression on hashed character n-grams of host and path."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, hosts: Sequence[str], paths: Sequence[str], block: Sequence[int],
            rounds: int = 300, rate: float = 0.5, decay: float = 1e-3) -> UrlModel:
        """Full-batch gradient descent with L2 decay; classes count equally."""
        rows = [_features(h, p) for h, p in zip(hosts, paths)]
        y = np.asarray(block, float)
        share = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
        x = np.zeros((len(rows), BUCKETS), np.float32)
        for i, row in enumerate(rows):
            x[i, row] = 1 / np.sqrt(max(1, len(row)))
        weights, bias = np.zeros(BUCKETS), 0.0
        for _ in range(rounds):
            error = (1 / (1 + np.exp(-(x @ weights + bias))) - y) * share
            weights -= rate * 20 * (x.T @ error + decay * weights)
            bias -= rate * error.sum()
        return cls(weights, bias)

    def probability(self, host: str, path: str) -> float:
        """How likely the URL is to be blocked."""
        row = _features(host, path)
        z = self.weights[row].sum() / np.sqrt(max(1, len(row))) + self.bias
        return float(1 / (1 + np.exp(-z)))


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url",
               rules: Sequence[tuple[str, str]] = RULES, labelled: pd.DataFrame | None = None,
               threshold: float = 0.5) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` of every page.

    The longest rule that fits decides; otherwise the model blocks a page whose
    probability reaches ``threshold``. A URL that is null or has no ``://`` has an empty
    host and path and is judged like any other. Repeated rows stay; other columns
    of ``pages`` are not read. The model is trained in the driver on ``labelled``, a
    small table with columns ``url`` and ``block``.
    """
    labelled = labelled_urls() if labelled is None else labelled
    parts = labelled["url"].str.extract(r"://([^/?#]*)([^?#]*)").fillna("")
    model = UrlModel.fit(parts[0].str.lower(), parts[1], labelled["block"])

    @F.pandas_udf("double")
    def probability(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for host, path in frames:
            yield pd.Series([model.probability(h, p) for h, p in zip(host, path)], dtype=float)

    rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
              .withColumn("_rule", rule).withColumn("block_probability", probability("host", "path")))
    learned = F.when(F.col("block_probability") >= threshold, "block").otherwise("allow")
    return judged.select(key, "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", learned).alias("verdict"), "block_probability")
