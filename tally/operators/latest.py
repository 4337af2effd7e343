"""Latest row per key, as one aggregation instead of a window sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   count_as: str | None = None) -> DataFrame:
    """For each key, the row whose ``order`` columns are largest, compared left to right.

    NULLs compare lowest. ``max`` of a struct is an ordinary aggregate, so Spark
    combines partial maxima before the shuffle: a key holding a large share of
    all rows costs one partial row per task, unlike ``row_number`` over a
    window, which sorts every row of a key in a single task. Columns outside
    ``keys`` and ``order`` are not carried; put every wanted column in
    ``order`` (trailing ones only break exact ties). ``count_as`` adds the number
    of rows seen per key.
    """
    aggs = [F.max(F.struct(*[F.col(c) for c in order])).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_best.{c}").alias(c) for c in order]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)
