"""Jobs that deliver records downstream: JSON array file enrichment, exports and publishing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    json_object_keys,
    posexplode,
    size,
)
from pyspark.sql.types import ArrayType, StructType

from millrace.functions import open_json
from millrace.functions.numbers import finite_or_null
from millrace.functions.payloads import decode_json
from millrace.operators.json_fields import explode_array_elements
from millrace.operators.reuse import with_column_evaluated_once
from millrace.plans import arrays, deliver
from millrace.plans.publish import PublishConfig, publish, publish_requests
from millrace.queries import replay
from millrace.queries.replay import RUN
from millrace.reports import traffic
from millrace.schemas import BOOLEAN, DOUBLE, INSTANT, TEXT, build_schema
from millrace.session import new_scratch_dir
from millrace.sources import zones
from millrace.sources.documents import Documents
from millrace.sources.named_files import read_text_files
from millrace.sources.tables import (
    ensure_min_partitions,
    read_for_parsing,
    read_table,
    table_location,
)
from millrace.sources.task_files import resolve_task_folder
from millrace.sources.zone import Zone
from millrace.streaming import flows

MAX_MESSAGE_BYTES = 32_768


def _read_published_messages(outbox: Zone, body: StructType) -> DataFrame:
    """Read the published messages and decode them as a consumer would."""
    messages = with_column_evaluated_once(
        outbox.read(), "body", decode_json(col("value"), body)
    )
    field_count = size(json_object_keys(col("value").cast("string")))
    return messages.select(
        col("key").alias("partition_key"), field_count.alias("field_count"), "body.*"
    )


def _read_published_events(outbox: Zone, lake: Zone) -> DataFrame:
    event_columns = (
        "event_id",
        "timestamp",
        "user_id",
        "device_id",
        "value",
        "campaign",
        "processing_id",
    )
    body = build_schema(
        StructType([lake.schema[name] for name in event_columns]), enriched=BOOLEAN
    )
    return _read_published_messages(outbox, body).drop("field_count")


def _array_files(folder: str) -> Documents:
    return Documents(table_location(folder, "array_files"), packed=True)


def _enrichment_check_columns() -> list[Column]:
    """Return columns for verifying that a parsed `record` and its `text` are enriched and otherwise intact."""
    record = col("record")
    return [
        open_json.as_integer(open_json.field(record, "event_id")).alias("event_id"),
        open_json.field(record, "enriched").cast("boolean").alias("enriched"),
        size(open_json.members(record)).alias("field_count"),
        col("text").alias("record"),
    ]


def enrich_files(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the JSON array files and return the records in the output files."""
    output_dir = new_scratch_dir(spark)
    arrays.enrich_files(spark, _array_files(folder), output_dir, RUN.id)
    written_keys = (
        arrays.enrichment_manifest_zone(spark, output_dir)
        .read()
        .filter(col("reason").isNull())
        .select("object_key")
    )
    elements = explode_array_elements(
        read_text_files(written_keys, resolve_task_folder(spark, output_dir))
    )
    return elements.select("object_key", "position", *_enrichment_check_columns())


def deliver_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each array file, write it to a key based on its ID, publish its records and return the messages."""
    work_dir = new_scratch_dir(spark)
    target_key = format_string("enriched/%d.json", "file_id")
    outbox = zones.outbox(spark, f"{work_dir}/outbox")
    publish_config = PublishConfig(outbox, f"{work_dir}/unsent")
    arrays.deliver_files(
        spark,
        _array_files(folder),
        f"{work_dir}/target",
        publish_config,
        RUN.id,
        target_key,
    )
    messages = ensure_min_partitions(outbox.read()).withColumn(
        "text", col("value").cast("string")
    )
    return messages.withColumn("record", open_json.parse(col("text"))).select(
        col("request.object_key").alias("target_key"),
        "request.position",
        col("key").alias("partition_key"),
        *_enrichment_check_columns(),
    )


def export_json_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Export the lake as JSON array files and aggregate the output by event type."""
    output_dir = new_scratch_dir(spark)
    arrays.export_arrays(read_table(spark, folder, "lake_events"), output_dir, RUN.id)
    objects = decode_json(
        col("body"),
        ArrayType(build_schema(event_type=TEXT, value=DOUBLE, timestamp=INSTANT)),
    )
    files = with_column_evaluated_once(
        arrays.array_export_zone(spark, output_dir).read(), "objects", objects
    )
    records = files.select(
        size("objects").alias("size"), posexplode("objects").alias("position", "record")
    )
    return records.groupBy("record.event_type").agg(
        count("*").alias("records"),
        F.sum(finite_or_null(col("record.value"))).alias("total_value"),
        F.max("record.timestamp").alias("last_timestamp"),
        count_if(col("position") == 0).alias("files"),
        F.max("size").cast("bigint").alias("largest_file"),
    )


def publish_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the requested records keyed by event type and return the published messages."""
    requests = read_table(spark, folder, "publish_requests")
    work_dir = new_scratch_dir(spark)
    outbox = zones.outbox(spark, f"{work_dir}/outbox")
    publish_requests(
        requests, PublishConfig(outbox, f"{work_dir}/unsent", MAX_MESSAGE_BYTES), RUN.id
    )
    return _read_published_messages(
        outbox, requests.schema["records"].dataType.elementType
    ).drop("field_count")


def publish_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count the publishable and rejected records in each publish request."""
    return traffic.count_publish_failures(
        read_table(spark, folder, "publish_requests"), MAX_MESSAGE_BYTES
    )


def publish_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all lake events keyed by user ID and return the published messages."""
    events = read_for_parsing(spark, folder, "lake_events")
    work_dir = new_scratch_dir(spark)
    outbox = zones.outbox(spark, f"{work_dir}/outbox")
    publish(events, col("user_id"), PublishConfig(outbox, f"{work_dir}/unsent"), RUN.id)
    return _read_published_messages(
        outbox,
        events.select(
            "event_id", "event_type", "timestamp", "value", "campaign"
        ).schema,
    )


def curate_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Curate, enrich and publish the raw files, then return the published events."""
    work_dir = new_scratch_dir(spark)
    raw_path = replay.write_raw_files(spark, folder, work_dir)
    lake = replay.in_catalog(replay.create_empty_lake(spark, folder, work_dir))
    outbox = zones.outbox(spark, f"{work_dir}/outbox")
    publish_config = PublishConfig(outbox, f"{work_dir}/unsent")
    deliver.curate_and_publish(
        spark,
        raw_path,
        lake.location,
        f"{work_dir}/quarantine",
        lake.table,
        publish_config,
        RUN,
    )
    return _read_published_events(outbox, lake)


def stream_deliver(spark: SparkSession, folder: str) -> DataFrame:
    """Curate, enrich and publish the raw files as a stream, with a restart, and return the published events."""
    work_dir = new_scratch_dir(spark)
    lake = replay.create_empty_lake(spark, folder, work_dir)
    outbox = zones.outbox(spark, f"{work_dir}/outbox").create()
    publish_config = PublishConfig(outbox, f"{work_dir}/unsent")
    for raw_path in replay.simulate_raw_file_arrivals(spark, folder, work_dir):
        flows.stream_deliver(
            raw_path,
            lake,
            f"{work_dir}/quarantine",
            publish_config,
            replay.create_stream_runner(work_dir),
        )
    return _read_published_events(outbox, lake).drop("processing_id")
