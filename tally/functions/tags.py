"""Tag extraction from post tag strings such as ``<scala><apache-spark>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag: '<', one or more characters other than '<' and '>', then '>'.
TAG_PATTERN = "<[^<>]+>"


def extract_tags(tags: Column) -> Column:
    """ARRAY<STRING> of successive non-overlapping tag matches, brackets, case and repeats kept.

    A NULL tag string gives NULL; a string without a match gives an empty array.
    """
    return F.regexp_extract_all(tags, F.lit(TAG_PATTERN), 0)


def has_tag(tags: Column) -> Column:
    """TRUE when the tag string holds at least one tag."""
    return tags.rlike(TAG_PATTERN)
