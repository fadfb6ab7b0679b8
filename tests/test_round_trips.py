"""Round-trip tests against Python's json module for queries whose output has several valid serializations."""

import json

import pyarrow.parquet as pq
import pytest

from millrace.operators.json_leaves import extract_json_leaves
from millrace.queries import stages
from tests.samples import make_raw_lines
from tests.support import to_sorted_tuples, canonical_json, column


@pytest.fixture(params=["sample_tables", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def parse_json_object(text: str | bytes) -> dict | None:
    try:
        value = json.loads(text.decode() if isinstance(text, bytes) else text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_encoded_records_round_trip(spark, folder):
    records = [
        record
        for row in read_table_rows(folder, "publish_requests")
        for record in row["records"] or []
        if record
    ]
    # JSON has no NaN literal, so NaN is serialized as a string.
    expected = [
        canonical_json(json.dumps(record).replace(": NaN", ': "NaN"'))
        for record in records
    ]
    assert sorted(
        map(canonical_json, column(stages.encode_payloads(spark, folder), "body"))
    ) == sorted(expected)


def test_enriched_payloads_keep_every_field(spark, folder):
    enriched = {
        (row.shard, row.sequence_no): row
        for row in stages.enrich_payload(spark, folder).collect()
    }
    for message in read_table_rows(folder, "stream_messages"):
        row, record = enriched[
            message["shard"], message["sequence_no"]
        ], parse_json_object(message["payload"])
        assert (row.reason is None) == (record is not None)
        if record is not None:
            value = record.get("value")
            derived_fields = (
                {"value_squared": float(value) * value}
                if isinstance(value, (int, float))
                else {}
            )
            assert json.loads(row.line) == record | derived_fields | {
                "processed_at": "2024-02-01T00:00:00.000000"
            }


def test_json_scan_returns_one_row_per_line_and_keeps_corrupt_records(spark, folder):
    lines = [
        row["line"]
        for row in read_table_rows(folder, "raw_lines")
        if row["line"] and row["line"].strip()
    ]
    rows = stages.scan_json(spark, folder).collect()
    corrupt_records = {row.corrupt_record for row in rows}
    assert len(rows) == len(lines)
    assert {
        line for line in lines if parse_json_object(line) is None
    } <= corrupt_records
    valid_ids = [
        (json.loads(line).get("event_id"),)
        for line in lines
        if line not in corrupt_records
    ]
    assert to_sorted_tuples(
        [(row.event_id,) for row in rows if row.corrupt_record is None]
    ) == to_sorted_tuples(valid_ids)


def test_extracts_leaves_from_deeply_nested_json(spark):
    nested_json = '{"a":' * 150 + "[" * 150 + "true" + "]" * 150 + "}" * 150
    assert to_sorted_tuples(
        extract_json_leaves(make_raw_lines(spark, nested_json))
    ) == [(0, "/a" * 150 + "/0" * 150, 300, "boolean", "true", None)]
