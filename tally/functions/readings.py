"""Device-reading messages: decoding payloads and encoding readings and statistics.

A message payload is a reading when its bytes are valid UTF-8 holding one JSON
object, whatever its field order or extra fields. Each wanted field must also
have the right JSON type: ``timestamp`` an integer (epoch milliseconds),
``device`` a string and ``value`` a number; a field of another type (a quoted
number, say) is NULL. Payloads are parsed into Spark's VARIANT type, whose
per-field type tags make those checks built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quarantine reasons for messages that are not readings.
REASON_TOMBSTONE = "tombstone"
REASON_INVALID_UTF8 = "invalid_utf8"
REASON_NOT_OBJECT = "not_object"

# JSON integer literals parse to integer types; a literal with a fraction, even
# ".0", parses to DECIMAL or DOUBLE and is therefore not an integer.
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"

# Epoch milliseconds of 0001-01-01 and 9999-12-31T23:59:59.999, the TIMESTAMP range.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999


def payload_text(value: Column) -> Column:
    """The payload bytes as a string (no validation)."""
    return value.cast("string")


def payload_document(value: Column) -> Column:
    """The reading fields of a payload that is valid UTF-8 holding one JSON object, else NULL.

    Each field is a VARIANT, NULL where absent; of a repeated field name the last one counts.
    JSON functions stop after the first value and ignore what follows, so the text is also
    read as the only element of an array and as the only field of an object.
    """
    text = payload_text(value)
    alone = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & (F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))) == F.array(F.lit("v")))
             & F.json_object_keys(text).isNotNull())
    return F.when(F.is_valid_utf8(text) & F.coalesce(alone, F.lit(False)),
                  F.from_json(text, "timestamp variant, device variant, value variant"))


def rejection_reason(value: Column, doc: Column) -> Column:
    """Why a message is not a reading, or NULL when it is one."""
    return (F.when(value.isNull(), F.lit(REASON_TOMBSTONE))
            .when(~F.is_valid_utf8(payload_text(value)), F.lit(REASON_INVALID_UTF8))
            .when(doc.isNull(), F.lit(REASON_NOT_OBJECT)))


def _typed(doc: Column, key: str, type_pattern: str, target: str) -> Column:
    return F.when(F.schema_of_variant(doc[key]).rlike(type_pattern), F.try_variant_get(doc[key], "$", target))


def reading_millis(doc: Column) -> Column:
    """``timestamp`` when it is a JSON integer in the TIMESTAMP range, else NULL."""
    ms = _typed(doc, "timestamp", _INTEGER_TYPES, "bigint")
    return F.when(ms.between(_MIN_MILLIS, _MAX_MILLIS), ms)


def reading_device(doc: Column) -> Column:
    """``device`` when it is a JSON string (escapes decoded), else NULL."""
    return _typed(doc, "device", r"^STRING$", "string")


def reading_value(doc: Column) -> Column:
    """``value`` when it is a JSON number, else NULL."""
    return _typed(doc, "value", _NUMBER_TYPES, "double")


def reading_message(reading_time: Column, device: Column, value: Column) -> Column:
    """UTF-8 JSON bytes ``{"timestamp": epoch ms, "device": ..., "value": ...}``."""
    return F.to_json(F.struct(F.unix_millis(reading_time).alias("timestamp"),
                              device.alias("device"), value.alias("value"))).cast("binary")


def statistic_message(min_value: Column, max_value: Column, avg_value: Column) -> Column:
    """JSON text of an object with exactly the fields ``min``, ``max`` and ``avg``."""
    return F.to_json(F.struct(min_value.alias("min"), max_value.alias("max"),
                              avg_value.alias("avg")))
