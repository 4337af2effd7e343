"""Reusable operators: latest row per key, broadcast guard, compute-once, parallelism, writers."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F
from tally.operators.compute_once import ensure_parallelism, with_computed
from tally.operators.latest import latest_per_key
from tally.plans import devices as D
from tally.plans import visits as V


def test_latest_per_key_orders_left_to_right_with_nulls_lowest(spark):
    rows = [("a", 1, None, "x"), ("a", 1, 5, "y"), ("a", 0, 9, "z"), ("b", None, 1, "q"), ("b", None, None, "r")]
    df = spark.createDataFrame(rows, "k string, t int, v int, name string")
    got = {r.k: (r.t, r.v, r.name, r.n) for r in latest_per_key(df, ["k"], ["t", "v", "name"], "n").collect()}
    assert got == {"a": (1, 5, "y", 3), "b": (None, 1, "q", 2)}


def test_latest_per_key_survives_a_hot_key(spark):
    hot = spark.range(200_000).select(F.lit("hot").alias("k"), F.col("id").alias("t"))
    cold = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("t"))
    got = {r.k: r.t for r in latest_per_key(hot.union(cold), ["k"], ["t"]).collect()}
    assert got["hot"] == 199_999 and len(got) == 1001


def test_with_computed_keeps_filters_above_the_expression(spark):
    df = spark.createDataFrame([("a,b,c",), ("a",)], "line string")
    out = with_computed(df, ["line"], {"fields": F.split("line", ",")}).where(F.size("fields") > 1)
    assert [r.fields for r in out.collect()] == [["a", "b", "c"]]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("Generate")


def test_ensure_parallelism(spark):
    one = spark.range(0, 100, 1, 1)
    assert ensure_parallelism(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(0, 100, 1, 8)
    assert ensure_parallelism(many, 4) is many


def test_parse_and_decode_write_both_tables(spark, sf_dir, tmp_dir):
    lines = spark.read.parquet(os.path.join(sf_dir, "visit_log.parquet"))
    V.parse_log_to_tables(lines, f"{tmp_dir}/visits", f"{tmp_dir}/bad_lines")
    assert spark.read.parquet(f"{tmp_dir}/visits").count() + \
        spark.read.parquet(f"{tmp_dir}/bad_lines").count() == lines.count()
    messages = spark.read.parquet(os.path.join(sf_dir, "device_messages.parquet"))
    D.decode_topic_to_tables(messages, f"{tmp_dir}/readings", f"{tmp_dir}/bad_messages")
    readings = spark.read.parquet(f"{tmp_dir}/readings")
    quarantine = spark.read.parquet(f"{tmp_dir}/bad_messages")
    assert readings.count() + quarantine.count() == messages.count()
    keys = Counter((r.partition, r.offset) for r in readings.union(quarantine.select(
        "partition", "offset", "arrival", F.lit(None).cast("timestamp"), F.lit(None).cast("string"),
        F.lit(None).cast("double"))).collect())
    assert max(keys.values()) == 1


def test_command_line_lists_and_runs_jobs(spark, small_sf_dir, tmp_dir, capsys):
    from tally.cli import batch_jobs, main
    assert {"top_countries", "reading_decode", "tag_affinity", "vacancy_current"} <= set(batch_jobs())
    assert main(["list"]) == 0
    assert "top_countries\t" in capsys.readouterr().out
    out = os.path.join(tmp_dir, "top")
    assert main(["run", "top_countries", "--tables", small_sf_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
