"""Streaming versions of the batch jobs. Sinks are idempotent, so replaying a micro-batch creates no duplicates."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.enrichment import build_purchase_profiles
from millrace.plans.curate import curate_lines
from millrace.plans.deliver import deliver_lines
from millrace.plans.ingest import ingest
from millrace.plans.load import LoadTargets, upsert_records, load_files
from millrace.plans.publish import PublishConfig
from millrace.plans.relay import relay, relay_profiles
from millrace.run import Run
from millrace.session import materialize_and_count
from millrace.sources import lines, zones
from millrace.sources.broker import MessageSink
from millrace.sources.documents import DOCUMENT_SCHEMA, LISTING_SCHEMA, Documents
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.lake import Lake
from millrace.sources.zone import Zone
from millrace.streaming.runner import BatchHandler, Stage, StreamRunner


def read_line_stream(
    spark: SparkSession, raw_zone: str, runner: StreamRunner
) -> DataFrame:
    """Stream the lines of JSON Lines files under `raw_zone`, reading each file once."""
    return lines.with_source_file(
        runner.reader(spark).load(raw_zone, "text", **lines.TEXT_OPTIONS)
    )


def _build_ingestion_stage(batches: DataFrame, raw_zone: str, error_zone: str) -> Stage:
    return Stage(
        batches, lambda batch, run: ingest(batch, raw_zone, error_zone, run.id)
    )


def _build_delivery_stage(
    raw_zone: str,
    lake: Lake,
    quarantine: str,
    publish_config: PublishConfig,
    runner: StreamRunner,
) -> Stage:
    new_lines = read_line_stream(lake.spark, raw_zone, runner)
    return Stage(
        new_lines,
        lambda batch, run: deliver_lines(
            lines.with_line_id(batch), lake, quarantine, publish_config, run
        ),
    )


def stream_ingest(
    batches: DataFrame, raw_zone: str, error_zone: str, runner: StreamRunner
) -> None:
    """Ingest pushed batches as they arrive, logging the counts of each micro-batch."""
    runner.run_stages(ingest=_build_ingestion_stage(batches, raw_zone, error_zone))


def stream_curate(
    raw_zone: str, lake: Lake, quarantine: str, runner: StreamRunner
) -> None:
    """Curate raw files as they land, writing late events to their event-date partition."""
    new_lines = read_line_stream(lake.spark, raw_zone, runner)
    runner.run(
        new_lines,
        lambda batch, run: curate_lines(
            lines.with_line_id(batch), lake, quarantine, run
        ),
    )


def stream_deliver(
    raw_zone: str,
    lake: Lake,
    quarantine: str,
    publish_config: PublishConfig,
    runner: StreamRunner,
) -> None:
    """Curate raw files as they land, and publish the rows added to the lake."""
    runner.run_stages(
        deliver=_build_delivery_stage(
            raw_zone, lake, quarantine, publish_config, runner
        )
    )


def ingest_to_downstream(
    batches: DataFrame,
    raw_zone: str,
    error_zone: str,
    lake: Lake,
    quarantine: str,
    publish_config: PublishConfig,
    runner: StreamRunner,
) -> None:
    """Run the end-to-end event pipeline. Delivery reads the raw zone, so it also picks up replayed dead letters."""
    zones.raw_zone(lake.spark, raw_zone).create()
    runner.run_stages(
        ingest=_build_ingestion_stage(batches, raw_zone, error_zone),
        deliver=_build_delivery_stage(
            raw_zone, lake, quarantine, publish_config, runner
        ),
    )


def stream_relay(
    messages: DataFrame,
    stream: MessageSink,
    archive: str,
    dead_letters: str,
    runner: StreamRunner,
) -> None:
    """Enrich, archive and republish every message of a keyed stream."""
    runner.run(
        messages, lambda batch, run: relay(batch, stream, archive, dead_letters, run)
    )


def stream_profiles(
    messages: DataFrame,
    records: KeyedTable,
    stream: MessageSink,
    dead_letters: str,
    runner: StreamRunner,
) -> None:
    """Republish every message with its user's purchase profile, using a table snapshot taken at stream startup."""
    profiles = materialize_and_count(build_purchase_profiles(records.read()))
    runner.run(
        messages,
        lambda batch, run: relay_profiles(batch, profiles, stream, dead_letters, run),
    )


def stream_documents(
    spark: SparkSession, source: Documents, handler: BatchHandler, runner: StreamRunner
) -> None:
    """Pass each document to `handler` once, and again whenever it is overwritten.

    Spark's file source skips empty and hidden files. For unpacked sources, one stream therefore logs newly
    discovered files, and a second reads that log.
    """
    if source.packed:
        return runner.run(
            runner.follow(spark, source.location, DOCUMENT_SCHEMA), handler
        )
    file_log = Zone(
        spark,
        f"{runner.checkpoint}/seen",
        LISTING_SCHEMA,
        rows_per_file=runner.max_files_per_batch and 1,
    )

    def discover_new_files(_: DataFrame, __: Run) -> None:
        new_files = source.listing(spark).join(
            file_log.recover().read(), LISTING_SCHEMA.names, "anti"
        )
        if not new_files.isEmpty():
            file_log.append(new_files)

    return runner.run_stages(
        discover=Stage(
            spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1),
            discover_new_files,
        ),
        main=Stage(
            file_log.follow(runner.reader(spark)),
            lambda listing, run: handler(source.fetch(listing), run),
        ),
    )


def stream_load_csv(
    spark: SparkSession, uploads: Documents, targets: LoadTargets, runner: StreamRunner
) -> None:
    """Load each CSV upload once, as it arrives. A file discovered late never overwrites newer data."""
    stream_documents(
        spark,
        uploads,
        lambda batch, run: load_files(batch, targets, run, merge=False),
        runner,
    )


def stream_upsert(
    updates: DataFrame, table: KeyedTable, rejects_path: str, runner: StreamRunner
) -> None:
    """Upsert records that may arrive out of order. Late or duplicate updates never overwrite newer ones."""
    runner.run(
        updates,
        lambda batch, run: upsert_records(
            batch, table, rejects_path, run.id, merge=False
        ),
    )
