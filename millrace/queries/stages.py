"""Intermediate job outputs, for tracing which stage modified or rejected a row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, octet_length

from millrace.functions import open_json, paths, payloads, times
from millrace.operators import cleaning, enrichment, messages, routing, shape
from millrace.operators.cleaning import ROW_INDEX_COLUMN
from millrace.operators.json_fields import explode_array_elements
from millrace.queries import replay
from millrace.queries.replay import RUN
from millrace.reports.csv_quality import extract_headers
from millrace.schemas import PURCHASE_SCHEMA, REQUIRED_FIELDS, TEXT, build_schema
from millrace.session import new_scratch_dir
from millrace.sources import scans, zones
from millrace.sources.tables import read_table
from millrace.sources.zone import Zone
from millrace.streaming.flows import read_line_stream
from millrace.streaming.runner import StreamRunner

BATCH_MESSAGE_KEY = ("batch_id", "position")
STREAM_MESSAGE_KEY = ("shard", "sequence_no")


def unnest_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Explode pushed batches into one row per message, still base64-encoded."""
    return routing.unnest_batches(read_table(spark, folder, "pushed_batches"))


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pushed message's decoded size and text; values are null from the failed decoding step onward."""
    decoded = routing.decode_messages(unnest_batches(spark, folder))
    return decoded.select(
        *BATCH_MESSAGE_KEY, octet_length("content").alias("bytes"), "text"
    )


def require_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each pushed message that parses as JSON has the required fields."""
    record = col("record")
    decoded = routing.decode_messages(unnest_batches(spark, folder)).filter(
        record.isNotNull()
    )
    return decoded.select(
        *BATCH_MESSAGE_KEY,
        (~routing.is_missing_required_field(record)).alias("has_required_names"),
    )


def route_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's ingestion route and payload without writing anything."""
    routed = routing.route_messages(unnest_batches(spark, folder))
    return routed.select(*BATCH_MESSAGE_KEY, "route", "reason", "raw_type", "payload")


def write_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted messages to a raw zone and read back each line with its partition's event type."""
    zone = zones.raw_zone(spark, new_scratch_dir(spark))
    zone.append(routing.raw_events(route_messages(spark, folder)))
    return routing.restore_raw_types(zone.read())


def scan_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw files with the `nested_events` schema, keeping nonconforming lines in `corrupt_record`."""
    raw_dir = replay.write_raw_files(spark, folder, new_scratch_dir(spark))
    return scans.scan_json(
        spark, raw_dir, read_table(spark, folder, "nested_events").schema
    )


def scan_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream incoming raw files across a restart and return the lines read. Null lines become empty strings."""
    work_dir = new_scratch_dir(spark)
    sink = Zone(
        spark, f"{work_dir}/seen", build_schema(line=TEXT), rebalance=False
    ).create()
    runner = replay.create_stream_runner(work_dir)
    for raw_dir in replay.simulate_raw_file_arrivals(spark, folder, work_dir):
        runner.run(
            read_line_stream(spark, raw_dir, runner),
            lambda batch, run: sink.append(batch, run.id),
        )
    return sink.read()


def stamp_run(spark: SparkSession, folder: str) -> DataFrame:
    """Add the run ID and timestamp audit columns to the nested events."""
    return read_table(spark, folder, "nested_events").withColumns(RUN.stamps())


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive date partition columns from each nested event's timestamp; null for non-ISO timestamps."""
    events = read_table(spark, folder, "nested_events").select("event_id", "timestamp")
    return events.withColumns(times.date_parts(times.parse_iso_time(col("timestamp"))))


def require_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nested events with a non-null event type and timestamp."""
    valid_events, _ = shape.split_by_required_columns(
        read_table(spark, folder, "nested_events"), REQUIRED_FIELDS
    )
    return valid_events


def write_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Write `lake_events` to a partitioned lake and read it back through the catalog."""
    return replay.in_catalog(
        replay.create_seeded_lake(spark, folder, new_scratch_dir(spark))
    ).events()


def scan_json_array(spark: SparkSession, folder: str) -> DataFrame:
    """Explode JSON array files into one JSON string per element."""
    return (
        explode_array_elements(read_table(spark, folder, "array_files"))
        .drop("record")
        .withColumnRenamed("text", "record")
    )


def enriched_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enriched record count or rejection reason for each array file."""
    return enrichment.enrich_arrays(read_table(spark, folder, "array_files")).drop(
        "body"
    )


def _read_requested_records(spark: SparkSession, folder: str) -> DataFrame:
    return messages.explode_publish_requests(
        read_table(spark, folder, "publish_requests")
    )


def mark_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Mark every record in the publish requests as enriched."""
    return enrichment.mark_enriched(_read_requested_records(spark, folder))


def default_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count publish request records per message key."""
    encoded = messages.encode_messages(
        _read_requested_records(spark, folder), col("event_type")
    )
    return encoded.groupBy("key").agg(count("*").alias("records"))


def encode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each publish request record as a message key and JSON body."""
    return messages.encode_messages(
        _read_requested_records(spark, folder), col("event_type")
    ).drop("reason")


def _parse_payload() -> Column:
    return open_json.parse(payloads.decode_utf8(col("payload")))


def scan_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the stream from the oldest message, across a restart, and decode the payloads as text."""
    messages_df = read_table(spark, folder, "stream_messages")
    work_dir = new_scratch_dir(spark)
    sink = Zone(spark, f"{work_dir}/seen", messages_df.schema, rebalance=False)

    def write_to_sink(stream: DataFrame, runner: StreamRunner) -> None:
        runner.run(stream, lambda batch, run: sink.append(batch, run.id))

    replay.run_with_restart(
        messages_df,
        replay.is_early_arrival(messages_df, "arrived_at"),
        work_dir,
        write_to_sink,
    )
    return sink.read().select(
        *STREAM_MESSAGE_KEY,
        "partition_key",
        payloads.decode_utf8(col("payload")).alias("text"),
    )


def parse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stream message's JSON type (null for invalid JSON) and event type."""
    record = col("record")
    parsed = read_table(spark, folder, "stream_messages").withColumn(
        "record", _parse_payload()
    )
    event_type = open_json.as_text(record, "event_type").alias("event_type")
    return parsed.select(
        *STREAM_MESSAGE_KEY, open_json.json_type(record).alias("kind"), event_type
    )


def square_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the `value_squared` the relay would add to each message, or null if it would add none."""
    value_squared = enrichment.squared(col("value")).alias("value_squared")
    messages_df = read_table(spark, folder, "stream_messages").withColumn(
        "value", open_json.field(_parse_payload(), "value")
    )
    return messages_df.select(*STREAM_MESSAGE_KEY, value_squared)


def stamp_iso_time(spark: SparkSession, folder: str) -> DataFrame:
    """Format each message's arrival time as the `processed_at` string used in a rebuilt archive."""
    processed_at = times.format_utc(col("arrived_at")).alias("processed_at")
    return read_table(spark, folder, "stream_messages").select(
        *STREAM_MESSAGE_KEY, processed_at
    )


def date_path(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages per arrival date partition of the archive."""
    path = concat_ws(
        "/", *paths.date_partition_columns(col("arrived_at")).values()
    ).alias("date_path")
    return (
        read_table(spark, folder, "stream_messages")
        .groupBy(path)
        .agg(count("*").alias("messages"))
    )


def enrich_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relay's enriched output line or rejection reason for each message."""
    enriched = enrichment.enrich_messages(
        read_table(spark, folder, "stream_messages"), lit(RUN.clock)
    )
    return enriched.select(*STREAM_MESSAGE_KEY, "partition_key", "reason", "line")


def _read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_files")


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CSV header variant with its normalized column name and occurrence count."""
    return (
        extract_headers(_read_uploads(spark, folder))
        .groupBy("header", "column_name")
        .agg(count("*").alias("files"))
    )


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV rows into named string columns: empty for a missing cell, null for a column absent from the file."""
    rows = cleaning.select_csv_columns(
        _read_uploads(spark, folder), PURCHASE_SCHEMA.names
    )
    return rows.filter(col(ROW_INDEX_COLUMN).isNotNull()).select(
        "file_id", ROW_INDEX_COLUMN, *PURCHASE_SCHEMA.names
    )


def _cleaned(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    rows = cleaning.clean_rows(_read_uploads(spark, folder), PURCHASE_SCHEMA)
    return cleaning.with_derived_columns(rows, RUN.clock).select(
        "file_id", ROW_INDEX_COLUMN, *columns
    )


def fill_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numeric CSV columns, with 0 for missing values and null for unparseable ones."""
    return _cleaned(spark, folder, "event_id", "user_id", "quantity", "price")


def fill_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the string CSV columns, with empty strings for missing values."""
    return _cleaned(spark, folder, "note", "promo__code")


def coerce_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CSV row's parsed date and date parts; null for missing or invalid dates."""
    return _cleaned(spark, folder, "date", "year", "month", "day")


def line_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return quantity times price for each CSV row after filling missing values, with the load timestamp."""
    return _cleaned(spark, folder, "quantity", "price", "total", "processed_at")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate cleaned CSV rows within each file, keeping the first occurrence."""
    return cleaning.clean_and_deduplicate_rows(
        _read_uploads(spark, folder), PURCHASE_SCHEMA
    ).select("file_id", ROW_INDEX_COLUMN, *PURCHASE_SCHEMA.names)


def sibling_path(spark: SparkSession, folder: str) -> DataFrame:
    """Return the object key of each CSV file's Parquet copy."""
    source_key = col("object_key")
    return _read_uploads(spark, folder).select(
        source_key, paths.parquet_sibling(source_key).alias("parquet_key")
    )
