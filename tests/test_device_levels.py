"""Hourly levels against a plain walk through each device's readings."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest

from tally.plans.device_levels import device_hourly_levels

HOUR, HOLD = 3_600_000, 6 * 3_600_000


def test_levels_weigh_values_by_how_long_they_stood(spark):
    rng = random.Random(4)
    start = 1_709_510_400_000
    found = [("ab"[rng.random() < 0.2], start + rng.randrange(80 * HOUR) // 10**6 * 10**6, rng.randrange(50) / 2) for _ in range(60)]
    found += [("c", start, 1.0), ("c", start, 3.0), ("c", start + HOUR // 2, 2.0), ("c", start + HOLD, 5.0)]
    messages = [(json.dumps({"timestamp": t, "device": d, "value": v}).encode(), i) for i, (d, t, v) in enumerate(found + found[:9])]
    values = {}
    for d, t, v in found:
        values[d, t] = max(v, values.get((d, t), v))
    total, stood = defaultdict(float), defaultdict(int)
    for (d, t), v in values.items():
        end = min([t + HOLD] + [u for e, u in values if e == d and u > t])
        while t < end:
            part = min(end, t - t % HOUR + HOUR) - t
            total[d, t // HOUR] += v * part
            stood[d, t // HOUR] += part
            t += part
    rows = device_hourly_levels(_messages(spark, messages)).selectExpr("device", "unix_millis(hour) hour", "level", "covered_seconds").collect()
    got = {(r.device, r.hour // HOUR): (r.level, r.covered_seconds) for r in rows}
    assert len(rows) == len(got) and got == {k: pytest.approx((total[k] / stood[k], stood[k] / 1000)) for k in total}
    assert all(0 < seconds <= 3600 for _, seconds in got.values())


def _messages(spark, messages):
    return spark.createDataFrame(messages, "value binary, offset long").selectExpr(
        "cast(null as binary) key", "value", "'t' topic", "0 partition", "offset", "timestamp_seconds(0) timestamp", "1 timestampType")
