"""Comparison helpers: Spark results against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("visit_log", "vacancies", "posts", "device_messages")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        path = os.path.join(sf_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(_norm(v) for v in row) for row in rows]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def assert_same_rows(actual, expected, ordered: bool = False):
    """Equal rows (as a multiset unless ``ordered``); floats equal to about 7 digits.

    Sums of doubles depend on the order they are added in, so floats are
    compared with a relative tolerance rather than exactly.
    """
    if not ordered and Counter(actual) == Counter(expected):
        return
    left, right = (actual, expected) if ordered else (sorted(actual, key=_sort_key),
                                                      sorted(expected, key=_sort_key))
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    if bad and not ordered:
        missing = Counter(expected) - Counter(actual)
        extra = Counter(actual) - Counter(expected)
        assert not missing and not extra, (
            f"missing {len(missing)}: {list(missing)[:3]}; extra {len(extra)}: {list(extra)[:3]}")
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"
