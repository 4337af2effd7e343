"""Column expressions for headerless, comma-separated log lines.

A log line is split on every comma: quotes carry no meaning, fields are not
trimmed and empty fields (trailing ones included) are kept. One trailing
carriage return, left by files written with CRLF line ends, is removed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_DELIMITER = ","

# Anchored with \z rather than $, which in Java regexes also matches before a
# final line terminator.
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def strip_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """ARRAY<STRING> of the comma-separated fields, trailing empty fields kept."""
    return F.split(strip_trailing_cr(line), FIELD_DELIMITER, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based), or NULL when the line is shorter."""
    return F.get(fields, index)


def is_decimal_number(text: Column) -> Column:
    """Optional sign, digits, optional fraction and exponent; no spaces."""
    return F.coalesce(text.rlike(_DECIMAL), F.lit(False))


def is_int32(text: Column) -> Column:
    """Optional sign and digits only, with a value in the 32-bit INT range."""
    return F.coalesce(text.rlike(_INTEGER) & text.try_cast("int").isNotNull(), F.lit(False))
