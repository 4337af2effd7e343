"""Exact quantiles per group, also for a group that holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_root


def values_at(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, tuple[int, int]],
              count_as: str = "n") -> DataFrame:
    """Per group, its number of values and those at given positions in ascending order.

    ``shares`` names each wanted value by a fraction ``(a, b)``: of n values, the one at position
    ceil(a * n / b), from 1. So ``(1, 2)`` is the lower median. Rows with a NULL key or value
    don't count.

    Sorting a group in one task would put a hot group's rows in one place. Instead equal
    values are counted first, the counts are range-partitioned by group and value, and each
    partition adds up its own counts on top of the totals of the partitions before it. Only
    one row per group and partition is gathered.
    """
    checkpoint_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    present = df.select(*keys, value).dropna()
    # Checkpointed, so that a row's partition is the same for every later step.
    counts = (present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
              .repartitionByRange(n, *keys, value).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    parts = counts.groupBy(*keys, "_part").agg(F.sum("_count").alias("_sum"))
    group = Window.partitionBy(*keys)
    totals = parts.select(*keys, "_part", F.sum("_sum").over(group).alias(count_as),
                          (F.sum("_sum").over(group.orderBy("_part")) - F.col("_sum")).alias("_before"))
    within = Window.partitionBy(*keys, "_part").orderBy(value)
    reached = counts.join(totals, [*keys, "_part"]).withColumn("_upto", F.col("_before") + F.sum("_count").over(within))
    position = lambda a, b: F.ceil(F.lit(a) * F.col(count_as) / F.lit(b))
    return reached.groupBy(*keys, count_as).agg(*[
        F.min(F.when(F.col("_upto") >= position(a, b), F.col(value))).alias(name) for name, (a, b) in shares.items()])
