"""Dense 0-based ids in sort order, without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id packs (partition << 33) + row number


def dense_ids(values: DataFrame, column: str, id_column: str = "id",
              partitions: int | None = None) -> DataFrame:
    """Each distinct ``column`` value with its 0-based rank in ascending order.

    ``row_number`` over an unpartitioned window would move every value into a
    single task. Instead the distinct values are range-partitioned and sorted
    within each partition, a value's rank inside its partition comes from its
    row position, and the partition's offset is the number of values in all
    earlier partitions. Only one row per partition is ever gathered in one
    place. The result is checkpointed, so every later use sees the same ids.
    Ranks follow Spark's ordering (UTF-8 byte order, i.e. code-point order, for
    strings). NULL values are excluded.
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    positioned = (distinct.repartitionByRange(n, column).sortWithinPartitions(column)
                  .withColumn("_pos", F.monotonically_increasing_id())
                  .select(column,
                          F.shiftright("_pos", _ROW_BITS).alias("_part"),
                          (F.col("_pos").bitwiseAND((1 << _ROW_BITS) - 1)).alias("_local"))
                  .checkpoint(eager=True))
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (positioned.join(F.broadcast(offsets), "_part")
            .select(column, (F.col("_offset") + F.col("_local")).cast("int").alias(id_column)))
