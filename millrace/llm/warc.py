"""Write web pages to WARC archives, and read archives record by record.

Each task writes one archive atomically, and a retry overwrites it. Each archive is read sequentially by a single
task in bounded memory. Duplicate payloads are detected without shuffling the payloads themselves.
"""

import hashlib
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.frames import join_facts, limit_arrow_batches
from millrace.llm.warc_format import Record, format_digest, encode_record, read_records
from millrace.session import get_target_parallelism, materialize
from millrace.sources.folder import Folder
from millrace.sources.task_files import list_files, run_tasks, resolve_task_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Non-alphanumeric characters allowed in a URI without percent-encoding.
URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
BATCH_BYTES = 2**22
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", URI_SAFE_CHARS)


def _record_id(page_id: Column, url: Column, content_hash: Column) -> Column:
    """Derive a deterministic UUID from the record's contents, so that task retries produce the same id."""
    hex_digest = sha2(to_json(struct(page_id, url, content_hash)), 256)
    return regexp_replace(
        hex_digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _encode_page_record(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": format_digest(hashlib.sha1(payload).digest()),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"], fields["WARC-Refers-To-Target-URI"] = original[
            "record_id"
        ], _encode_uri(original["url"])
    return encode_record(
        fields,
        HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload),
        level,
    )


def write_warc(
    pages: DataFrame,
    location: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 1000,
    level: int = 4,
    filesystem: FileSystem | None = None,
) -> None:
    """Write each row's `page_id`, `url` and `html` as a WARC record. The folder must not already contain archives.

    Payloads of at least `min_revisit_bytes` are deduplicated: among rows sharing a payload, those with the largest
    id are written as responses and the rest as revisits of one of them. Duplicate rows therefore produce duplicate
    records, and null ids sort lowest. Null html is treated as empty, a null or empty URL becomes `about:blank`,
    and other columns are ignored. Empty input produces no archive.
    """
    spark = pages.sparkSession
    limit_arrow_batches(spark)
    folder = resolve_task_folder(spark, location, filesystem)
    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    if Folder(spark, location).matches("*.warc.gz"):
        raise FileExistsError(f"{location} has archives already")

    page_id = col("page_id")
    url = col("url")
    content_hash = col("content")
    payload = coalesce(col("html"), lit("")).cast("binary")
    df = pages.select(
        page_id, make_valid_utf8(url).alias("url"), payload.alias("payload")
    )
    df = df.withColumn("content", sha2("payload", 256)).withColumn(
        "record_id", _record_id(page_id, url, content_hash)
    )
    groups = df.where(length("payload") >= min_revisit_bytes).groupBy(content_hash)
    groups = groups.agg(
        F.max(struct(page_id, url, "record_id")).alias("original"),
        count("*").alias("n"),
    )
    duplicates = materialize(groups.where(col("n") > 1).drop("n"))
    df = join_facts(
        df,
        duplicates,
        "content",
        "left",
        200 + coalesce(octet_length("original.url"), lit(0)),
    )
    df = df.withColumn(
        "original", when(~col("original.page_id").eqNullSafe(page_id), col("original"))
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> None:
        records = (
            _encode_page_record(page, date, level)
            for batch in batches
            for page in batch.to_pylist()
        )
        if first_record := next(records, None):
            with folder.create(
                f"part-{TaskContext.get().partitionId():06}.warc.gz"
            ) as stream:
                stream.writelines(chain([first_record], records))

    run_tasks(df.drop("content"), write_partition)


def _as_batches(archive: str, records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    rows, estimated_bytes = [], 0
    for offset, fields, payload, fault in records:
        header_values = [
            fields.get(f"warc-{name}")
            for name in ("type", "record-id", "refers-to", "target-uri")
        ]
        rows.append((archive, offset, *header_values, fields, payload, fault))
        estimated_bytes += 1000 + len(payload or b"")
        if estimated_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)
            rows, estimated_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, location: str, filesystem: FileSystem | None = None
) -> DataFrame:
    """Read the `.warc.gz` files under a folder into a DataFrame with `RECORD_SCHEMA`, one row per record.

    `payload` is the content block without its HTTP header, and `fields` holds the full WARC header. `fault` is
    null for a valid record, `block_digest` or `payload_digest` for a digest mismatch, and `gzip`, `truncated` or
    `framing` for an unreadable section. After a fault, reading resumes at the next record.
    """
    folder = resolve_task_folder(spark, location, filesystem)
    archives = list_files(spark, folder).where(col("key").endswith(".warc.gz"))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (key for batch in batches for key in batch["key"].to_pylist()):
            with io.BufferedReader(folder.open(archive), BATCH_BYTES) as stream:
                yield from _as_batches(archive, read_records(stream))

    return (
        archives.select("key")
        .repartition(get_target_parallelism(spark))
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record each revisit refers to. It is null for other records."""
    referenced_ids = materialize(
        records.select(col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    originals = join_facts(
        records, referenced_ids, "record_id", "semi", 100
    ).dropDuplicates(["record_id"])
    originals = materialize(
        originals.select("record_id", struct(*columns)).toDF(
            "refers_to_record", "original"
        )
    )
    return join_facts(
        records,
        originals,
        "refers_to_record",
        "left",
        100 + length(to_json("original")),
    )
