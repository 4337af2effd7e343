"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import scratch_path

_ROW_BITS = 33  # monotonically_increasing_id packs (partition << 33) + row number


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs no earlier step, fixes row numbers and
    random choices, and lets Spark know the table's size before it plans a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, key: str, **options: object) -> DataFrame:
    """As ``stored``, in one bucket per shuffle partition, so that grouping by ``key`` moves no row.

    ``options`` are those of the Parquet writer.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = path.rsplit("/", 1)[1].replace("-", "_")
    df.repartition(n, key).write.options(path=path, **options).bucketBy(n, key).saveAsTable(table)
    found = spark.table(table)
    found.schema  # resolves the table, whose entry in the catalog can go; its files stay
    spark.sql(f"DROP TABLE {table}")
    return found


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for helper columns, made longer where ``df`` has such columns."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of ``df``, whatever their names, to select from a frame made from it."""
    return [F.col(quoted(c)) for c in df.columns]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def running_total(rows: DataFrame, order: list[str | Column], value: str, total: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows that come before in ``order``.

    Rows are range-partitioned by ``order`` and summed within each partition; only one
    sum per partition is gathered in one place. Ties take one of their possible orders.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
                    .withColumn("_id", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright("_id", _ROW_BITS)), "running-total")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier(Window.orderBy("_part"))), F.lit(0)).alias("_before"))
    within = F.coalesce(F.sum(value).over(earlier(Window.partitionBy("_part").orderBy("_id"))), F.lit(0))
    return (placed.withColumn(total, within).join(F.broadcast(before), "_part")  # one row per partition
            .withColumn(total, F.col(total) + F.col("_before")).select(*rows.columns, total))
