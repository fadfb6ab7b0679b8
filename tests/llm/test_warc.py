"""Tests for WARC archive layout, round trips and corruption handling. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import io
import random
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import coalesce, col

from millrace.llm import queries, queries_sql
from millrace.llm.warc import read_warc, resolve_revisits, write_warc
from millrace.llm.warc_format import format_digest, encode_record, read_records
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, timestamp_at, to_sorted_tuples, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def record(block: bytes, **fields: str) -> bytes:
    return encode_record({"WARC-Type": "resource", **fields}, block, 6)


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def outcomes(archive: bytes) -> list:
    return [
        warc_record.fault or warc_record.payload
        for warc_record in read_records(io.BytesIO(archive))
    ]


def test_records_are_length_delimited_in_separate_gzip_members():
    blocks = [
        b"",
        FAKE_WARC_RECORD.encode(),
        random.Random(0).randbytes(3_000_000),
        record(b"inner"),
    ]
    members = [record(block, Note="n" * 5000) for block in blocks]
    assert outcomes(b"".join(members)) == blocks
    offsets = [
        warc_record.offset
        for warc_record in read_records(io.BytesIO(b"".join(members)))
    ]
    assert offsets == [sum(map(len, members[:i])) for i in range(len(members))]


def test_archive_is_read_lazily():
    stream = io.BytesIO(
        record(b"first") + record(random.Random(0).randbytes(1_000_000))
    )
    assert next(read_records(stream)).payload == b"first"
    assert stream.tell() < 100_000


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (replace_in_gzip_member(record(b"abc"), b"abc", b"abd"), "block_digest"),
        (
            record(
                b"abc",
                **{"WARC-Payload-Digest": format_digest(hashlib.sha1(b"x").digest())},
            ),
            "payload_digest",
        ),
        (replace_in_gzip_member(record(b"abc"), b"Length: 3", b"Length: 2"), "framing"),
        (
            replace_in_gzip_member(
                record(b"abc"), b"Length: 3", b"Length: 999999999999"
            ),
            "framing",
        ),
        (
            replace_in_gzip_member(record(b"abc"), b"Length: 3", b"Length: -3"),
            "framing",
        ),
        (gzip.compress(gzip.decompress(record(b"abc")) * 2), "framing"),
        (record(b"abc")[:-8] + bytes(8), "gzip"),
        (b"no gzip at all \x1f\x8b\x08 really", "gzip"),
    ],
    ids=[
        "block",
        "payload",
        "too short",
        "too long",
        "negative",
        "two in one",
        "checksum",
        "junk",
    ],
)
def test_reader_reports_corrupt_record_and_continues(damaged, fault):
    assert outcomes(record(b"before") + damaged + record(b"after")) == [
        b"before",
        fault,
        b"after",
    ]


def test_truncation_is_detected_at_every_offset():
    last = record(b"last")
    assert all(
        outcomes(record(b"a") + last[:size]) == [b"a", "truncated"]
        for size in range(1, len(last))
    )


def test_sha256_payload_digest_is_verified():
    digest = "SHA-256:" + hashlib.sha256(b"abc").hexdigest()
    assert outcomes(
        b"".join(
            record(block, **{"warc-payload-digest": digest}) for block in (b"abc", b"x")
        )
    ) == [
        b"abc",
        "payload_digest",
    ]


def test_pages_round_trip_through_viewfs(spark):
    location = f"viewfs://store/mounted/{uuid4().hex}"
    duplicate_html = generate_text(1, 400)
    rows = [
        (1, "http://example.com/é\r\nX: 1", duplicate_html),
        (2, None, duplicate_html),
        (3, "", FAKE_WARC_RECORD),
        (4, "u", ""),
    ]
    write_warc(table(spark, PAGE_SCHEMA, rows), location, timestamp_at())
    records = resolve_revisits(read_warc(spark, location), "payload")
    html = coalesce("original.payload", "payload").cast("string")
    assert to_sorted_tuples(
        records.select(col("fields")["page-id"], "record_type", "url", html, "fault")
    ) == [
        ("1", "revisit", "http://example.com/%C3%A9%0D%0AX:%201", duplicate_html, None),
        ("2", "response", "about:blank", duplicate_html, None),
        ("3", "response", "about:blank", FAKE_WARC_RECORD, None),
        ("4", "response", "u", "", None),
    ]
    with pytest.raises(FileExistsError):
        write_warc(table(spark, PAGE_SCHEMA, rows), location, timestamp_at())


def test_archives_are_valid_gzip_and_revisits_omit_payload(spark, work):
    write_warc(
        table(
            spark, PAGE_SCHEMA, [(page_id, "u", "same" * 250) for page_id in range(3)]
        ).coalesce(1),
        work,
        timestamp_at(),
    )
    (archive,) = Path(work).iterdir()
    content = gzip.decompress(archive.read_bytes())
    assert archive.name.endswith(".warc.gz")
    assert (
        content.count(b"WARC-Date: 2024-01-01T00:00:00Z"),
        content.count(b"same"),
    ) == (3, 250)


EDGE_CASE_PAGES = [
    *[(page_id, f"u{page_id}", "é" * 500) for page_id in range(40)],
    *[
        (50, None, "x" * 999),
        (51, None, "x" * 999),
        (52, "u", None),
        (53, "u", ""),
        (54, "u", generate_text(2, 200_000)),
    ],
    *[
        (60, "u", "y" * 1000),
        (61, "u", "y" * 1000),
        (61, "u", "y" * 1000),
        (None, "u", "y" * 1000),
        (None, None, None),
    ],
]


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_round_trip_matches_sql_on_edge_case_pages(
    spark, tmp_path, without_broadcasts, rows
):
    with_conflicting_columns(table(spark, PAGE_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_matches_sql(
        queries.warc_round_trip(spark, str(tmp_path)),
        queries_sql.ARCHIVED_PAGES_SQL,
        str(tmp_path),
    )


def test_round_trip_matches_sql_on_sample_pages(spark, sample_tables):
    assert_matches_sql(
        queries.warc_round_trip(spark, sample_tables),
        queries_sql.ARCHIVED_PAGES_SQL,
        sample_tables,
    )
