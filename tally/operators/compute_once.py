"""Evaluate expensive per-row expressions once, and spread small inputs over all cores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, keep: Sequence[str], columns: Mapping[str, Column]) -> DataFrame:
    """Select ``keep`` plus ``columns``, evaluating each new column's expression once per row.

    Catalyst pushes a filter below the projection that defines the columns it
    tests and substitutes their defining expressions, so a filter on an
    expensive column (a parsed JSON document, a split line) evaluates that
    expression again, once per predicate. Producing the columns with a
    one-element generator keeps later filters above it, so the expressions run
    exactly once.
    """
    fields = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(fields)))


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` (default: the cluster's cores) if it has fewer.

    A table stored as one large row group scans as a single task, and every
    CPU-heavy step before the first shuffle would run there. Large inputs,
    split into many partitions by the scan, are returned unchanged.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
