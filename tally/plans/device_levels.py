"""The level of each device over time, where every reading counts for as long as it stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.devices import complete_readings, load_device_messages

HOLD_SECONDS = 6 * 3600
_HOUR = 3_600_000  # milliseconds


def device_hourly_levels(messages: DataFrame, hold_seconds: int = HOLD_SECONDS) -> DataFrame:
    """``device``, ``hour``, ``level`` and ``covered_seconds`` for every hour in which a value holds.

    A value holds from its reading time to the device's next one, but for ``hold_seconds`` at
    most. ``level`` is the mean of the values weighted by how long each holds within the hour,
    ``covered_seconds`` how long any does. Of readings of one device and time only the largest
    value counts, so redeliveries and the order of arrival don't matter.

    Readings are put in order within intervals of ``hold_seconds``, so a device that sends a
    large share of all messages is spread over many tasks. The first reading of an interval
    also stands at the end of the interval before it, where it ends the last value.
    """
    hold = hold_seconds * 1000
    values = (complete_readings(messages).groupBy("device", F.unix_millis("reading_time").alias("since"))
              .agg(F.max("value").alias("value")).withColumn("interval", F.floor(F.col("since") / hold)))
    first = (values.groupBy("device", "interval").agg(F.min("since").alias("since"))
             .select("device", "since", F.lit(None).cast("double").alias("value"), (F.col("interval") - 1).alias("interval")))
    in_order = Window.partitionBy("device", "interval").orderBy("since")
    until = F.least(F.coalesce(F.lead("since").over(in_order), F.col("since") + hold), F.col("since") + hold)
    held = values.unionByName(first).withColumn("until", until).where(F.col("value").isNotNull())
    hours = F.sequence(F.floor(F.col("since") / _HOUR), F.floor((F.col("until") - 1) / _HOUR))
    parts = held.withColumn("hour", F.explode(hours)).withColumn(
        "stood", F.least("until", (F.col("hour") + 1) * _HOUR) - F.greatest("since", F.col("hour") * _HOUR))
    return parts.groupBy("device", "hour").agg(
        (F.sum(F.col("value") * F.col("stood")) / F.sum("stood")).alias("level"),
        (F.sum("stood") / 1000).alias("covered_seconds")).withColumn("hour", F.timestamp_millis(F.col("hour") * _HOUR))


# --------------------------------------------------------------------------- jobs


def run_device_hourly_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_hourly_levels(load_device_messages(spark, tables_dir))
