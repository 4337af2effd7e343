"""Silences: stretches in which a device sends nothing.

The stored table has one row per device with the stretches in which it was heard without a
longer pause. Such stretches merge in any order: an arrival that is read late joins the
stretch it is near to, splits a silence in two, or ends one. So neither the size of the
batches nor the order in which topic partitions are read changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.plans.devices import decoded_messages
from tally.streaming.devices import DEFAULT_TRIGGER
from tally.streaming.sinks import read_newest_per_key, write_batch, write_upserts

SILENCE_SECONDS = 6 * 3600


def _apart(later: Column, earlier: Column, seconds: int) -> Column:
    """Whether two times are more than ``seconds`` apart."""
    return F.unix_micros(later) - F.unix_micros(earlier) > seconds * 1_000_000


def heard_stretches(heard: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """``device`` and ``heard``: its stretches (``since``, ``until``), merged where no silence parts them.

    ``heard`` has any number of rows (``device``, ``since``, ``until``) that may overlap.
    """
    in_order = Window.partitionBy("device").orderBy("since", "until")
    reached = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parted = F.coalesce(_apart(F.col("since"), F.col("reached"), silence_seconds), F.lit(True))
    numbered = heard.withColumn("reached", reached).withColumn("stretch", F.sum(parted.cast("int")).over(in_order))
    merged = numbered.groupBy("device", "stretch").agg(F.min("since").alias("since"), F.max("until").alias("until"))
    return merged.groupBy("device").agg(F.sort_array(F.collect_list(F.struct("since", "until"))).alias("heard"))


def heard_in(arrivals: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """First and last arrival of each device in each interval as long as a silence.

    Arrivals within one interval are never a silence apart, so these two stand for all of
    them. Tasks combine them before the shuffle, which keeps a busy device to a few rows.
    """
    interval = F.window("arrival", f"{silence_seconds} seconds")
    return arrivals.where(F.col("device").isNotNull()).groupBy("device", interval).agg(
        F.min("arrival").alias("since"), F.max("arrival").alias("until")).drop("window")


def device_silence_stream(messages: DataFrame, table_path: str, checkpoint: str,
                          silence_seconds: int = SILENCE_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of every silence of more than ``silence_seconds``, also of those that still last.

    A device is heard at the arrival of each message that is a JSON object with a device name.
    It is silent between two successive arrivals, or from its last one to the newest arrival of
    any message, if these are further apart. Read the table with :func:`read_silences`.

    Each batch merges its arrivals into the rows of the devices it hears, and marks those
    devices that the newest arrival shows to be silent by now. It starts from the table as the
    batch before left it, so a batch that is repeated after a failure has the same result.
    """
    arrivals = decoded_messages(messages).select("device", "arrival")

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        newest = batch.agg(F.max("arrival").alias("newest"))
        heard = heard_in(batch, silence_seconds)
        quiet = None
        if batch_id:
            newest = newest.union(spark.read.parquet(f"{table_path}/newest/batch_id={batch_id - 1}")).agg(
                F.max("newest").alias("newest"))
            before = read_newest_per_key(spark, f"{table_path}/devices", ["device"], upto=batch_id - 1)
            devices = heard.select("device").distinct()
            heard = heard.unionByName(before.join(devices, "device", "left_semi").select("device", F.inline("heard")))
            quiet = before.where(F.col("silent_since").isNull()).join(devices, "device", "left_anti").select("device", "heard")
        write_batch(newest.coalesce(1), f"{table_path}/newest", batch_id)
        now = F.lit(spark.read.parquet(f"{table_path}/newest/batch_id={batch_id}").first()["newest"])
        last = F.element_at("heard", -1)["until"]
        silent = F.when(_apart(now, last, silence_seconds), last)
        rows = heard_stretches(heard, silence_seconds).withColumn("silent_since", silent)
        if quiet is not None:
            rows = rows.unionByName(quiet.withColumn("silent_since", silent).where(F.col("silent_since").isNotNull()))
        write_upserts(rows, f"{table_path}/devices", batch_id, ["device"])
        batch.unpersist()

    return (arrivals.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).foreachBatch(store).start())


def read_silences(spark: SparkSession, table_path: str) -> DataFrame:
    """Every silence: ``device``, ``silent_from``, and ``silent_to``, NULL while the device is still silent."""
    devices = read_newest_per_key(spark, f"{table_path}/devices", ["device"])
    ended = F.transform(F.slice("heard", 2, F.size("heard")), lambda next_one, i: F.struct(
        F.get("heard", i)["until"].alias("silent_from"), next_one["since"].alias("silent_to")))
    lasting = F.when(F.col("silent_since").isNotNull(), F.array(F.struct(
        F.col("silent_since").alias("silent_from"), F.lit(None).cast("timestamp").alias("silent_to"))))
    return devices.select("device", F.inline(F.concat(ended, F.coalesce(lasting, F.array().cast(
        "array<struct<silent_from:timestamp,silent_to:timestamp>>")))))
