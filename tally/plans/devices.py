"""Device telemetry: decoding the device topic and reading statistics.

Inputs are message-topic records with the columns a Kafka source yields:
``key``, ``value`` (payload bytes), ``topic``, ``partition``, ``offset``,
``timestamp`` (arrival at the broker) and ``timestampType``. Payloads are JSON
objects ``{"timestamp": epoch ms, "device": name, "value": number}``; see
:mod:`tally.functions.readings` for what counts as a reading.

Statistics use only built-in aggregates, so every job does a partial
aggregation in each task before its single shuffle; a device that sends a
large share of all messages costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.compute_once import ensure_parallelism, with_computed
from tally.operators.positions import values_at
from tally.session import checkpoint_root, scratch_path
from tally.sources.topics import Topic, read_topic, write_topic
from tally.functions.readings import (payload_document, reading_device, reading_message,
                                      reading_millis, reading_value, rejection_reason)
from tally.streaming.sinks import read_newest_per_key, write_upserts

DEVICE_TOPIC = "deviceTopic"
STATISTIC_TOPIC = "statisticTopic"
BATCH_SECONDS = 60

READING_COLUMNS = ["partition", "offset", "arrival", "reading_time", "device", "value"]
QUARANTINE_COLUMNS = ["partition", "offset", "arrival", "raw", "reason"]


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``reason`` (NULL for readings) and its decoded reading fields.

    Each payload is parsed once; filters on the decoded fields stay above the
    decoding (see :func:`tally.operators.compute_once.with_computed`).
    """
    parsed = messages.select(
        "partition", "offset", F.col("timestamp").alias("arrival"), F.col("value").alias("raw"),
        payload_document(F.col("value")).alias("doc"))
    doc = F.col("doc")
    return with_computed(parsed, ["partition", "offset", "arrival", "raw"], {
        "reason": rejection_reason(F.col("raw"), doc),
        "reading_time": F.timestamp_millis(reading_millis(doc)),
        "device": reading_device(doc),
        "value": reading_value(doc),
    })


def readings(messages: DataFrame) -> DataFrame:
    """Typed readings ``(partition, offset, arrival, reading_time, device, value)``."""
    return decoded_messages(messages).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def malformed_device_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not readings, with the raw bytes and the reason."""
    return (decoded_messages(messages).where(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS))


def decode_topic_to_tables(messages: DataFrame, readings_path: str, quarantine_path: str,
                           mode: str = "errorifexists") -> None:
    """Write readings to ``readings_path`` and undecodable messages to ``quarantine_path``.

    Payloads are decoded once; the decoded rows are persisted for the two
    writes and released afterwards.
    """
    decoded = decoded_messages(messages).persist()
    try:
        decoded.where(F.col("reason").isNull()).select(*READING_COLUMNS) \
            .write.mode(mode).parquet(readings_path)
        decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS) \
            .write.mode(mode).parquet(quarantine_path)
    finally:
        decoded.unpersist()


def value_stats(df: DataFrame, *keys) -> DataFrame:
    """``readings`` (non-NULL values), ``min``, ``max`` and ``avg`` of ``value`` per key."""
    aggs = [F.count("value").alias("readings"), F.min("value").alias("min"),
            F.max("value").alias("max"), F.avg("value").alias("avg")]
    grouped = df.groupBy(*keys) if keys else df
    return grouped.agg(*aggs)


def reading_stats(messages: DataFrame) -> DataFrame:
    """One row over the whole topic: count, min, max and mean of every reading's value.

    No row when no reading has a value.
    """
    return value_stats(readings(messages)).where(F.col("readings") > 0)


def device_stats_per_device(messages: DataFrame) -> DataFrame:
    """Reading count, min, max and mean per device (readings without device or value left out)."""
    usable = readings(messages).where(F.col("device").isNotNull() & F.col("value").isNotNull())
    return value_stats(usable, "device").select("device", "readings", "min", "max", "avg")


def complete_readings(messages: DataFrame) -> DataFrame:
    """Readings whose time, device and value are all present."""
    return readings(messages).where(F.col("reading_time").isNotNull() & F.col("device").isNotNull()
                                    & F.col("value").isNotNull())


def readings_publish(messages: DataFrame) -> DataFrame:
    """Keyless JSON messages ``(key, value)`` for every complete reading, repeats included."""
    return complete_readings(messages).select(
        F.lit(None).cast("binary").alias("key"),
        reading_message(F.col("reading_time"), F.col("device"), F.col("value")).alias("value"))


def publish_readings(messages: DataFrame, topic: Topic) -> None:
    """Write every complete reading of ``messages`` to ``topic`` as a keyless JSON message."""
    write_topic(readings_publish(messages), topic)


def device_last_reading(messages: DataFrame) -> DataFrame:
    """Latest reading per device by reading time (ties: larger value), with its first arrival.

    One aggregation: the maximum of (reading_time, value, -arrival) picks the
    latest reading and, among its copies, the earliest arrival.
    """
    ranked = complete_readings(messages).select(
        "device", F.struct("reading_time", "value",
                           (-F.unix_micros("arrival")).alias("neg_arrival")).alias("r"))
    return (ranked.groupBy("device").agg(F.max("r").alias("best"))
            .select("device", F.col("best.reading_time").alias("reading_time"),
                    F.col("best.value").alias("value"),
                    F.timestamp_micros(-F.col("best.neg_arrival")).alias("arrival")))


def late_readings(messages: DataFrame, max_delay_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Readings that reached the topic more than ``max_delay_seconds`` after they were taken."""
    delay_ms = F.unix_millis("arrival") - F.unix_millis("reading_time")
    return (readings(messages)
            .where(F.col("reading_time").isNotNull()
                   & (F.col("arrival") > F.col("reading_time")
                      + F.make_dt_interval(secs=F.lit(max_delay_seconds))))
            .select("partition", "offset", "device", "reading_time", "arrival",
                    (delay_ms / F.lit(1000.0)).alias("delay_seconds")))


def reading_quantiles_approx(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact reading count and approximate median and 95th percentile per device.

    Rank error is at most n/``accuracy``; devices with fewer than ``accuracy``
    readings get exact order statistics.
    """
    usable = readings(messages).where(F.col("device").isNotNull() & F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (usable.groupBy("device").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("device", "readings", F.col("q")[0].alias("p50_estimate"),
                    F.col("q")[1].alias("p95_estimate")))


def distinct_devices_by_hour_approx(messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct device names per hour of arrival, from HyperLogLog sketches."""
    named = readings(messages).where(F.col("device").isNotNull())
    # A tumbling window is aligned to the epoch whatever the session time zone.
    return (named.groupBy(F.window("arrival", "1 hour").start.alias("hour_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("device", lg_config_k))
                 .cast("double").alias("devices_estimate")))


def reading_outliers(messages: DataFrame, factor: float = 3.0) -> DataFrame:
    """Readings over ``factor`` interquartile ranges outside their own device's quartiles.

    Of a device's n values in ascending order, ``q1`` is the one at position ceil(n / 4) and
    ``q3`` the one at ceil(3n / 4). Readings without device or value are left out; redeliveries
    count each time. Differences up to 1e-9 are rounding and make no outlier.

    Payloads are decoded once, into a checkpoint that the quartiles and the comparison read.
    """
    checkpoint_root(messages.sparkSession)
    usable = (readings(messages).where(F.col("device").isNotNull() & F.col("value").isNotNull())
              .drop("reading_time").checkpoint(eager=True))
    quartiles = values_at(usable, ["device"], "value", {"q1": (1, 4), "q3": (3, 4)}).drop("n")
    reach = factor * (F.col("q3") - F.col("q1")) + 1e-9
    return (usable.join(quartiles, "device")
            .where((F.col("value") < F.col("q1") - reach) | (F.col("value") > F.col("q3") + reach))
            .select("partition", "offset", "arrival", "device", "value", "q1", "q3"))


# --------------------------------------------------------------------------- jobs


def load_device_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device topic as a table; spread over all cores when it scans as fewer partitions,
    since decoding JSON payloads is the CPU-heavy step."""
    return ensure_parallelism(spark.read.parquet(f"{tables_dir.rstrip('/')}/device_messages.parquet"))


def run_reading_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store readings and undecodable messages as two tables; return the stored readings."""
    folder = scratch_path(spark, "device-topic")
    messages = load_device_messages(spark, tables_dir)
    decode_topic_to_tables(messages, f"{folder}/readings", f"{folder}/quarantine")
    return spark.read.schema(readings(messages).schema).parquet(f"{folder}/readings")


def run_malformed_device_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_device_messages(load_device_messages(spark, tables_dir))


def run_reading_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_stats(load_device_messages(spark, tables_dir))


def run_readings_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the readings to a record folder standing for the device topic; return its messages."""
    topic = Topic(DEVICE_TOPIC, path=scratch_path(spark, "published"))
    publish_readings(load_device_messages(spark, tables_dir), topic)
    return read_topic(spark, topic).select("key", "value")


def run_device_stats_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_stats_per_device(load_device_messages(spark, tables_dir))


def run_device_last_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the latest reading of each device in an upserted table; return the table's rows."""
    path = scratch_path(spark, "last-readings")
    write_upserts(device_last_reading(load_device_messages(spark, tables_dir)), path, 0, ["device"])
    return read_newest_per_key(spark, path, ["device"])


def run_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_readings(load_device_messages(spark, tables_dir))


def run_reading_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_quantiles_approx(load_device_messages(spark, tables_dir))


def run_distinct_devices_by_hour_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_devices_by_hour_approx(load_device_messages(spark, tables_dir))


def run_reading_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_outliers(load_device_messages(spark, tables_dir))
