"""A copy of the visit log that can be shared: visitors can be told apart but not identified."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.broadcast import broadcast_if_small
from tally.plans.visits import load_visit_log, visit_log_parse

LEAST_VISITORS = 5


def pseudonym(address: Column, key: bytes) -> Column:
    """Keyed hash (HMAC-SHA256, in hex) of each address.

    Without the key, trying all addresses finds none. The key travels with the code of this
    function. A built-in expression would show it in query plans, and so in Spark's event log.
    """
    @F.arrow_udf("string")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if a is None else hmac.new(key, a.encode("utf-8"), hashlib.sha256).hexdigest()
                            for a in batch.to_pylist()], pa.string())
    return hashed(address)


def _shared_values(visits: DataFrame, column: str, least: int) -> DataFrame:
    """Values of ``column`` that at least ``least`` different addresses have; counted in two levels."""
    seen = visits.select(column, "source_ip").distinct()
    return seen.groupBy(F.col(column).alias(f"shared_{column}")).agg(F.count(F.lit(1)).alias("addresses")).where(
        F.col("addresses") >= least).drop("addresses")


def visit_log_release(lines: DataFrame, key: bytes, least_visitors: int = LEAST_VISITORS) -> DataFrame:
    """Well-formed visits without what could identify a visitor.

    ``visitor`` stands for the address and is the same in every run with the same ``key``. URLs
    lose what follows their first ``?`` or ``#``. User agents and search words that fewer
    than ``least_visitors`` different addresses have become NULL. Repeated lines stay.
    """
    if not key:
        raise ValueError("an empty key would let anyone find the addresses")
    visits = visit_log_parse(lines)
    released = visits
    for column in ("user_agent", "search_word"):
        shared = broadcast_if_small(_shared_values(visits, column, least_visitors))
        released = released.join(shared, F.col(column) == F.col(f"shared_{column}"), "left")
    return released.select(
        pseudonym(F.col("source_ip"), key).alias("visitor"), F.regexp_extract("dest_url", r"(?s)^([^?#]*)", 1).alias("url"),
        "visit_date", "ad_revenue", F.col("shared_user_agent").alias("user_agent"), "country_code", "language_code",
        F.col("shared_search_word").alias("search_word"), "duration")


# --------------------------------------------------------------------------- jobs


def run_visit_log_release(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The release under ``key``; without one, under a new random key, so that it can't be matched with other releases."""
    return visit_log_release(load_visit_log(spark, tables_dir), key or secrets.token_bytes(32))
