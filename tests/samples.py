"""Helpers for building job inputs in tests. All data, valid or malformed, is synthetic."""

import base64
import json
import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millrace import Run, schemas
from tests.support import timestamp_at, table

RUN = Run("first", timestamp_at(days=31))
NEXT_RUN = Run("second", timestamp_at(days=32))


def event(
    event_id=1, event_type="view", timestamp="2024-01-01T10:00:00Z", **fields
) -> str:
    """Return an event as a JSON string. The defaults produce a valid event."""
    return json.dumps(
        {
            "event_id": event_id,
            "event_type": event_type,
            "timestamp": timestamp,
            **fields,
        }
    )


def make_batch(
    spark: SparkSession, *payloads: str | bytes, batch_id: int = 1
) -> DataFrame:
    """Build a single pushed batch with one base64-encoded Kinesis record per payload."""
    payload_bytes = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    records = [
        {"kinesis": {"data": base64.b64encode(data).decode()}} for data in payload_bytes
    ]
    return table(
        spark, schemas.PUSHED_BATCH_SCHEMA, [(batch_id, timestamp_at(), records)]
    )


def make_raw_lines(spark: SparkSession, *lines: str | None) -> DataFrame:
    """Build a DataFrame of lines from a single raw file."""
    return table(
        spark,
        schemas.RAW_LINE_SCHEMA,
        [("file", line_id, timestamp_at(), line) for line_id, line in enumerate(lines)],
    )


def make_lake_rows(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build one lake row per dict of column overrides, defaulting to a view event on 2024-01-01."""
    defaults = {
        "event_type": "view",
        "year": 2024,
        "month": 1,
        "day": 1,
        "processing_id": "old",
        "processed_at": timestamp_at(),
    }
    return table(
        spark,
        schemas.EVENT_SCHEMA,
        [defaults | overrides for overrides in row_overrides],
    )


def make_message(
    sequence_no: int, payload: str, key: str | None = "a", minute: float = 0
) -> tuple:
    """Build a message row for a single-shard stream."""
    return 0, sequence_no, timestamp_at(minute), key, payload.encode()


def write_file(path: str, content: str, modified: datetime | None = None) -> None:
    """Write a text file, creating parent directories and optionally setting its modification time."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(content.encode())
    if modified:
        os.utime(path, (modified.timestamp(), modified.timestamp()))
