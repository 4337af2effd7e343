"""Device-topic jobs: DuckDB cross-checks, round trips and hand-built payloads."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tally.plans import devices as D

from helpers import  spark_rows

CHECKED = [
    ("reading_decode", D.readings),
    ("malformed_device_messages", D.malformed_device_messages),
    ("reading_stats", D.reading_stats),
    ("device_stats_per_device", D.device_stats_per_device),
    ("device_last_reading", D.device_last_reading),
    ("late_readings", D.late_readings),
]


@pytest.fixture(scope="module")
def messages(spark, sf_dir):
    return spark.read.parquet(os.path.join(sf_dir, "device_messages.parquet"))


def test_publish_round_trips(spark, messages):
    published = D.readings_publish(messages)
    assert published.schema.simpleString() == "struct<key:binary,value:binary>"
    topic = published.withColumn("topic", F.lit("deviceTopic")).withColumn("partition", F.lit(0)) \
        .withColumn("offset", F.monotonically_increasing_id()) \
        .withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(1))
    again = Counter(spark_rows(D.readings(topic).select("reading_time", "device", "value")))
    source = Counter(spark_rows(D.complete_readings(messages).select("reading_time", "device", "value")))
    assert again == source
    assert all(r.key is None for r in published.select("key").distinct().collect())


def _topic(spark, payloads):
    base = dt.datetime(2024, 3, 4, 0, 0, 0)
    rows = [(None, p, "deviceTopic", 0, i, base + dt.timedelta(seconds=30 * i), 1)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")


def test_payload_rules(spark):
    # Made-up payloads covering every decoding rule.
    payloads = [
        b'{"timestamp":1709510400000,"device":"device\\"\\u00e9\\ud83d\\ude00","value":10}',
        b'{"value":20.5,"extra":[1,2],"device":"d2","timestamp":1709510400000}',
        b'{"timestamp":"2024-03-04T00:00:00Z","device":"d3","value":"5.0"}',
        b'{"timestamp":1709510400000.0,"device":7,"value":null}',
        b'{}',
        None,
        b'\xff\xfe{"device":"x"}',
        b'',
        b'[1,2]',
        b'{"timestamp":1709510400000,"device":"d',
        b'{"value":1} junk',
        b'{"value":1}{"value":2}',
        b'{"value":1},{"value":2}',
        b'{"value":1}}',
        b'{"value":1,"device":"d","value":2}',
    ]
    topic = _topic(spark, payloads)
    got = {r.offset: r for r in D.readings(topic).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 14}
    assert (got[14].device, got[14].value) == ("d", 2.0)
    assert got[0].device == 'device"é\U0001F600' and got[0].value == 10.0
    assert got[0].reading_time == dt.datetime(2024, 3, 4, 0, 0, 0)
    assert (got[1].device, got[1].value) == ("d2", 20.5)
    assert (got[2].reading_time, got[2].device, got[2].value) == (None, "d3", None)
    assert (got[3].reading_time, got[3].device, got[3].value) == (None, None, None)
    reasons = {r.offset: r.reason for r in D.malformed_device_messages(topic).collect()}
    assert reasons == {5: "tombstone", 6: "invalid_utf8", 7: "not_object", 8: "not_object",
                       9: "not_object", 10: "not_object", 11: "not_object", 12: "not_object",
                       13: "not_object"}
    stats = D.reading_stats(topic).collect()
    assert [(s.readings, s.min, s.max, s.avg) for s in stats] == [(3, 2.0, 20.5, pytest.approx(32.5 / 3))]
    assert D.reading_stats(_topic(spark, [b'{"device":"a"}', None])).count() == 0


def test_last_reading_ignores_older_late_copies(spark):
    # Made-up readings of one device: a late, older reading must not win.
    payloads = [
        b'{"timestamp":1709510460000,"device":"a","value":1}',
        b'{"timestamp":1709510460000,"device":"a","value":3}',
        b'{"timestamp":1709510400000,"device":"a","value":9}',
        b'{"timestamp":1709510460000,"device":"a","value":3}',
    ]
    rows = D.device_last_reading(_topic(spark, payloads)).collect()
    assert [(r.device, r.value, r.arrival) for r in rows] == [
        ("a", 3.0, dt.datetime(2024, 3, 4, 0, 0, 30))]
