"""Jobs that export the lake as JSON array files, enrich such files, and publish their records."""

import logging
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from millrace.functions.payloads import encode_json
from millrace.operators.enrichment import enrich_arrays
from millrace.operators.reuse import cached
from millrace.plans.publish import PublishConfig, publish_documents
from millrace.run import idempotency_token
from millrace.schemas import INT, TEXT, build_schema
from millrace.sources.documents import Documents
from millrace.sources.named_files import read_text_files, write_text_files
from millrace.sources.tables import ensure_min_partitions
from millrace.sources.task_files import resolve_task_folder
from millrace.sources.zone import Zone

log = logging.getLogger(__name__)

ENRICHMENT_MANIFEST_SCHEMA = build_schema(
    object_key=TEXT, reason=TEXT, records=INT, target_key=TEXT
)


@dataclass(frozen=True)
class EnrichCounts:
    """Counts of enriched records and rejected files."""

    processed: int
    rejected_files: int


@dataclass(frozen=True)
class ArrayDeliveryCounts(EnrichCounts):
    """Enrichment counts, plus counts of published and failed records."""

    published: int
    failed_record_count: int


def enrichment_manifest_zone(spark: SparkSession, target_path: str) -> Zone:
    """Return the zone listing each source file of the last run with its `records` and `target_key`, or rejection `reason`."""
    return Zone(
        spark, f"{target_path}/_enrichment/files", ENRICHMENT_MANIFEST_SCHEMA, "json"
    )


def _with_target_keys(documents: DataFrame, target_key: Column | None) -> DataFrame:
    if target_key is None:
        return documents.withColumn("target_key", col("object_key"))
    keyed = documents.withColumn("target_key", target_key)
    if (
        collision := keyed.groupBy("target_key")
        .count()
        .filter("count > 1 OR target_key IS NULL")
        .first()
    ):
        raise ValueError(
            f"Each source needs a target key of its own, but {collision['count']} have {collision.target_key!r}"
        )
    return keyed


def enrich_files(
    spark: SparkSession,
    source: Documents,
    target_path: str,
    run_id: str,
    target_key: Column | None = None,
    filesystem: FileSystem | None = None,
) -> EnrichCounts:
    """Write each array file under `target_path` with every record marked as enriched.

    A file keeps its key unless `target_key` derives a new one from its `file_id`, `object_key` or `uploaded_at`.
    If `filesystem` is provided, tasks write through it, and it must be rooted at `target_path`.
    """
    folder = resolve_task_folder(spark, target_path, filesystem)
    documents = _with_target_keys(source.read(spark), target_key)
    with cached(enrich_arrays(ensure_min_partitions(documents), "target_key")) as files:
        write_text_files(
            files.filter(col("reason").isNull()), folder, col("target_key"), col("body")
        )
        enrichment_manifest_zone(spark, target_path).replace(
            files, idempotency_token("enrich", run_id)
        )
        counts = EnrichCounts(
            *files.agg(coalesce(F.sum("records"), lit(0)), count("reason")).first()
        )
    log.info("Run %s: %s", run_id, counts)
    return counts


def deliver_files(
    spark: SparkSession,
    source: Documents,
    target_path: str,
    publish_config: PublishConfig,
    run_id: str,
    target_key: Column | None = None,
    filesystem: FileSystem | None = None,
) -> ArrayDeliveryCounts:
    """Enrich the array files, then publish each output array as a request named after its target key."""
    enrich_counts = enrich_files(
        spark,
        source,
        target_path,
        idempotency_token("deliver-files", run_id),
        target_key,
        filesystem,
    )
    keys = (
        enrichment_manifest_zone(spark, target_path)
        .read()
        .filter(col("reason").isNull())
        .select("target_key")
    )
    arrays = read_text_files(
        keys.toDF("object_key"), resolve_task_folder(spark, target_path, filesystem)
    )
    requests = arrays.withColumn("body", concat(lit('{"records":'), "body", lit("}")))
    publish_counts = publish_documents(
        requests, publish_config, idempotency_token("deliver-files", run_id)
    )
    return ArrayDeliveryCounts(
        enrich_counts.processed,
        enrich_counts.rejected_files,
        publish_counts.published,
        publish_counts.failed_record_count,
    )


def array_export_zone(spark: SparkSession, target_path: str) -> Zone:
    """Return the export zone, which stores one row per file with a JSON array as its `body`."""
    return Zone(
        spark,
        target_path,
        build_schema(body=TEXT),
        "text",
        rebalance=False,
        rows_per_file=1,
    )


def pack_json_arrays(events: DataFrame, max_records: int) -> DataFrame:
    """Batch events into JSON arrays, each with a single event type and at most `max_records` records.

    Rows are numbered within each partition, so frequent event types cause no skew and only whole arrays are shuffled.
    """
    objects = events.select("event_type", encode_json(struct("*")).alias("object"))
    # A total ordering keeps the chunks deterministic across task retries.
    sorted_df = objects.sortWithinPartitions("event_type", "object")
    chunked = sorted_df.withColumn(
        "chunk", call_function("div", monotonically_increasing_id(), lit(max_records))
    )
    body = concat(lit("["), array_join(collect_list("object"), ","), lit("]"))
    return chunked.groupBy("event_type", "chunk").agg(body.alias("body")).select("body")


def export_arrays(
    events: DataFrame, target_path: str, run_id: str, max_records: int = 5000
) -> int:
    """Overwrite the export with array files of at most `max_records` events of one type, and return the file count."""
    export_zone = array_export_zone(events.sparkSession, target_path)
    return export_zone.replace(
        pack_json_arrays(events, max_records), idempotency_token("export", run_id)
    )
