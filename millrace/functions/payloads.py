"""Encode and decode message payloads (base64, UTF-8, JSON). Malformed input yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    to_json,
    try_to_binary,
    try_validate_utf8,
)
from pyspark.sql.types import DataType

DEFAULT_KEY = "default"

# Spark's JSON defaults drop null fields and truncate timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def decode_base64(text: Column) -> Column:
    """Decode base64 text to bytes."""
    return try_to_binary(text, lit("base64"))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(data.cast("string"))


def encode_json(record: Column) -> Column:
    """Serialize a struct to compact JSON, preserving null fields and microsecond precision."""
    return to_json(record, LOSSLESS_JSON_OPTIONS)


def decode_json(payload: Column, schema: DataType) -> Column:
    """Deserialize JSON from text or UTF-8 bytes. This is the inverse of `encode_json`."""
    return from_json(payload.cast("string"), schema, {"timeZone": "UTC"})


def routing_key(key: Column) -> Column:
    """Cast a message key to a string, falling back to `DEFAULT_KEY` if it is null."""
    return coalesce(key.cast("string"), lit(DEFAULT_KEY))
