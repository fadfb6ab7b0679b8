"""CLI commands that run jobs against storage paths. Commands with a `runner` parameter support streaming."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from millrace import schemas
from millrace.plans import (
    arrays,
    curate,
    deliver,
    erase,
    ingest,
    load,
    maintain,
    publish,
    recover,
    relay,
)
from millrace.queries.catalogue import all_queries
from millrace.reports import audience, journeys, lake_health, summaries
from millrace.reports.csv_quality import infer_columns
from millrace.run import Run
from millrace.sources import zones
from millrace.sources.documents import Documents
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.lake import Lake
from millrace.sources.lines import read_lines
from millrace.streaming import flows, lookback, sessions, totals
from millrace.streaming.runner import StreamRunner

COMMANDS: list[Callable] = []

STREAM_TABLES = {
    "window-totals": totals.window_totals,
    "failure-rate": totals.failure_rate,
    "key-state": totals.key_state,
    "sessions": sessions.stream_sessions,
    "click-to-purchase": lookback.click_to_purchase,
}
LAKE_REPORTS = {
    "run-audit": lake_health.run_audit,
    "late-arrivals": lake_health.late_arrivals,
    "delay-quantiles": lake_health.delay_quantiles,
    "delivery-gaps": lake_health.delivery_gaps,
    "column-profile": lake_health.column_profile,
    "daily-totals": summaries.daily_totals,
    "event-rollup": summaries.event_rollup,
    "top-users": summaries.top_users,
    "value-percentiles": summaries.value_percentiles,
    "active-users": audience.active_users,
    "cohort-retention": audience.cohort_retention,
    "identities": audience.stitch_identities,
    "user-sessions": journeys.user_sessions,
    "conversion-funnel": journeys.conversion_funnel,
    "campaign-attribution": journeys.campaign_attribution,
    "event-transitions": journeys.event_transitions,
}


def command(function: Callable) -> Callable:
    """Register a function as a CLI command."""
    COMMANDS.append(function)
    return function


def _resolve_choice(name: str, choices: Mapping[str, Callable]) -> Callable:
    if name not in choices:
        raise SystemExit(f"There is no {name}. Choose from: {', '.join(choices)}")
    return choices[name]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


@dataclass(frozen=True)
class Invocation:
    """The Spark session and run metadata passed to each command."""

    spark: SparkSession
    run: Run

    def lake(self, path: str, table: str | None) -> Lake:
        """Return the lake with the catalog table's schema, or the default schema if no table is given."""
        return (
            Lake.from_catalog(self.spark, path, table)
            if table
            else Lake(self.spark, path)
        )

    def whole_lake(self, path: str, table: str | None) -> Lake:
        """Return the lake with its full schema, so commands that copy rows keep columns added by schema evolution."""
        return (
            self.lake(path, table)
            if table
            else Lake(self.spark, path).with_stored_columns()
        )

    def rows(
        self, path: str, schema: StructType, runner: StreamRunner | None = None
    ) -> DataFrame:
        """Read the Parquet files at `path`, as a stream if a runner is given."""
        return (
            (runner.reader(self.spark) if runner else self.spark.read)
            .schema(schema)
            .parquet(path)
        )

    def downstream(
        self, outbox: str, unsent: str, max_bytes: int | None
    ) -> publish.PublishConfig:
        """Build the config for publishing messages to a file outbox."""
        return publish.PublishConfig(
            zones.outbox(self.spark, outbox), unsent, max_bytes
        )


@command
def ingest_batches(
    job: Invocation,
    batches: str,
    raw: str,
    errors: str,
    runner: StreamRunner | None = None,
) -> object:
    """Decode pushed batches into the raw zone and dead-letter the invalid records."""
    batches_df = job.rows(batches, schemas.PUSHED_BATCH_SCHEMA, runner)
    return (
        flows.stream_ingest(batches_df, raw, errors, runner)
        if runner
        else ingest.ingest(batches_df, raw, errors, job.run.id)
    )


@command
def ingest_documents(
    job: Invocation, requests: str, raw: str, errors: str, output: str | None = None
) -> None:
    """Ingest batches from JSON request documents, and show the per-batch counts or write them as Parquet."""
    _write_or_show(
        ingest.ingest_requests(
            Documents(requests).read(job.spark), raw, errors, job.run.id
        ),
        output,
    )


@command
def curate_events(
    job: Invocation,
    raw: str,
    lake: str,
    quarantine: str,
    table: str | None = None,
    runner: StreamRunner | None = None,
) -> object:
    """Append valid events from raw JSON Lines to the lake and quarantine the invalid ones."""
    if runner:
        return flows.stream_curate(raw, job.lake(lake, table), quarantine, runner)
    return curate.curate_lines(
        read_lines(job.spark, raw), job.lake(lake, table), quarantine, job.run
    )


@command
def curate_and_publish(
    job: Invocation,
    raw: str,
    lake: str,
    quarantine: str,
    outbox: str,
    unsent: str,
    table: str | None = None,
    max_bytes: int | None = None,
    runner: StreamRunner | None = None,
) -> object:
    """Curate raw JSON Lines, then publish the new lake rows keyed by event type."""
    sinks = job.lake(lake, table), quarantine, job.downstream(outbox, unsent, max_bytes)
    if runner:
        return flows.stream_deliver(raw, *sinks, runner)
    return deliver.deliver_lines(read_lines(job.spark, raw), *sinks, job.run)


@command
def ingest_to_downstream(
    job: Invocation,
    batches: str,
    raw: str,
    errors: str,
    lake: str,
    quarantine: str,
    outbox: str,
    unsent: str,
    runner: StreamRunner,
    table: str | None = None,
    max_bytes: int | None = None,
) -> None:
    """Stream pushed batches through the raw zone and the lake to the output stream."""
    batches_df = job.rows(batches, schemas.PUSHED_BATCH_SCHEMA, runner)
    publish_config = job.downstream(outbox, unsent, max_bytes)
    flows.ingest_to_downstream(
        batches_df,
        raw,
        errors,
        job.lake(lake, table),
        quarantine,
        publish_config,
        runner,
    )


@command
def publish_requests(
    job: Invocation,
    requests: str,
    outbox: str,
    unsent: str,
    max_bytes: int | None = None,
) -> object:
    """Publish records from a Parquet table with `request_id` and `records` columns, keyed by event type."""
    requests_df = job.spark.read.parquet(requests)
    return publish.publish_requests(
        requests_df, job.downstream(outbox, unsent, max_bytes), job.run.id
    )


@command
def publish_documents(
    job: Invocation,
    requests: str,
    outbox: str,
    unsent: str,
    max_bytes: int | None = None,
) -> object:
    """Publish schemaless records from JSON request documents, keyed by event type."""
    documents_df = Documents(requests).read(job.spark)
    return publish.publish_documents(
        documents_df, job.downstream(outbox, unsent, max_bytes), job.run.id
    )


@command
def publish_table(
    job: Invocation,
    records: str,
    outbox: str,
    unsent: str,
    key: str = "event_type",
    max_bytes: int | None = None,
) -> object:
    """Publish each row of a Parquet table as JSON, using the --key column as the message key."""
    records_df = job.spark.read.parquet(records)
    return publish.publish(
        records_df, col(key), job.downstream(outbox, unsent, max_bytes), job.run.id
    )


@command
def relay_messages(
    job: Invocation,
    messages: str,
    outbox: str,
    archive: str,
    dead_letters: str,
    runner: StreamRunner | None = None,
) -> object:
    """Enrich stream messages, archive them by date and republish them."""
    messages_df = job.rows(messages, schemas.STREAM_MESSAGE_SCHEMA, runner)
    sink = zones.outbox(job.spark, outbox)
    if runner:
        return flows.stream_relay(messages_df, sink, archive, dead_letters, runner)
    return relay.relay(messages_df, sink, archive, dead_letters, job.run)


@command
def enrich_profiles(
    job: Invocation,
    messages: str,
    table: str,
    outbox: str,
    dead_letters: str,
    runner: StreamRunner,
) -> None:
    """Publish stream messages again with their users' purchases from a table loaded with --columns purchases."""
    messages_df = job.rows(messages, schemas.STREAM_MESSAGE_SCHEMA, runner)
    purchases_table = load.get_target_table(job.spark, table)
    flows.stream_profiles(
        messages_df,
        purchases_table,
        zones.outbox(job.spark, outbox),
        dead_letters,
        runner,
    )


@command
def dedup_messages(
    job: Invocation, messages: str, outbox: str, runner: StreamRunner
) -> None:
    """Forward stream messages, dropping duplicates sent within an hour."""
    lookback.stream_dedup(
        job.rows(messages, schemas.STREAM_MESSAGE_SCHEMA, runner),
        zones.outbox(job.spark, outbox),
        runner,
    )


@command
def keep_table(
    job: Invocation, name: str, messages: str, table: str, runner: StreamRunner
) -> None:
    """Incrementally update a table such as window-totals, key-state or sessions from stream messages."""
    _resolve_choice(name, STREAM_TABLES)(
        job.rows(messages, schemas.STREAM_MESSAGE_SCHEMA, runner), table, runner
    )


@command
def rebuild_archive(
    job: Invocation, messages: str, archive: str, dead_letters: str
) -> object:
    """Rebuild the archive's daily partitions from retained stream messages."""
    return relay.rebuild_archive(
        job.rows(messages, schemas.STREAM_MESSAGE_SCHEMA),
        archive,
        dead_letters,
        job.run.id,
    )


@command
def enrich_files(
    job: Invocation,
    source: str,
    target: str,
    target_key: str = "object_key",
    packed: bool = False,
) -> object:
    """Mark every record of each JSON array file as enriched. --target-key is a SQL expression over object_key."""
    return arrays.enrich_files(
        job.spark, Documents(source, packed), target, job.run.id, expr(target_key)
    )


@command
def deliver_files(
    job: Invocation,
    source: str,
    target: str,
    outbox: str,
    unsent: str,
    target_key: str = "object_key",
) -> object:
    """Enrich JSON array files, then publish their records keyed by event type."""
    publish_config = job.downstream(outbox, unsent, None)
    return arrays.deliver_files(
        job.spark,
        Documents(source),
        target,
        publish_config,
        job.run.id,
        expr(target_key),
    )


@command
def export_arrays(
    job: Invocation,
    lake: str,
    target: str,
    table: str | None = None,
    max_records: int = 5000,
) -> object:
    """Export the lake as JSON array files with at most --max-records records each."""
    return {
        "files": arrays.export_arrays(
            job.whole_lake(lake, table).events(), target, job.run.id, max_records
        )
    }


@command
def load_csv(
    job: Invocation,
    uploads: str,
    table: str,
    rejects: str,
    notices: str,
    columns: str | None = None,
    key: str = "event_id",
    runner: StreamRunner | None = None,
) -> object:
    """Load CSV uploads into a key-value table. Columns may differ between files.

    For a typed table, set --columns to 'purchases', 'infer' or a DDL schema like 'id bigint, note string'.
    """
    source = Documents(uploads)
    if columns == "infer":
        schema = infer_columns(source.read(job.spark))
    else:
        schema = (
            schemas.PURCHASE_SCHEMA
            if columns == "purchases"
            else columns and StructType.fromDDL(columns)
        )
    targets = load.LoadTargets(
        table, source.root(job.spark), rejects, notices, schema, (key,)
    )
    if runner:
        return flows.stream_load_csv(job.spark, source, targets, runner)
    return load.load_csv(job.spark, source, targets, job.run)


@command
def apply_puts(
    job: Invocation,
    puts: str,
    table: str,
    rejects: str,
    key: str = "event_id",
    order: str = "put_seq",
    runner: StreamRunner | None = None,
) -> object:
    """Upsert Parquet rows into a key-value table, keeping the row with the highest --order value per --key."""
    schema = job.spark.read.parquet(puts).schema
    updates_df = job.rows(puts, schema, runner)
    target_table = KeyedTable(job.spark, table, schema, (key,), (order,))
    if runner:
        return flows.stream_upsert(updates_df, target_table, rejects, runner)
    return {
        "rejected_rows": load.upsert_records(
            updates_df, target_table, rejects, job.run.id
        )
    }


@command
def convert_csv(job: Invocation, source: str, target: str) -> object:
    """Clean large CSV files that share a header and write them as one Parquet dataset."""
    return {"rows": load.convert_csv(job.spark, source, target, job.run)}


@command
def append_new_events(
    job: Invocation, raw: str, lake: str, quarantine: str, table: str | None = None
) -> object:
    """Append only the raw events whose id is not already in the lake."""
    return maintain.append_new_events(
        read_lines(job.spark, raw), job.lake(lake, table), quarantine, job.run
    )


@command
def merge_corrections(
    job: Invocation, raw: str, lake: str, quarantine: str, table: str | None = None
) -> object:
    """Merge raw events into the lake, replacing rows with the same id."""
    return maintain.merge_corrections(
        read_lines(job.spark, raw), job.whole_lake(lake, table), quarantine, job.run
    )


@command
def backfill(
    job: Invocation,
    events: str,
    lake: str,
    quarantine: str,
    table: str | None = None,
    time_column: str = "timestamp",
) -> object:
    """Backfill the lake from a typed Parquet table of events, overwriting the partitions it covers."""
    events_df = job.spark.read.parquet(events).withColumnRenamed(
        time_column, "timestamp"
    )
    return curate.backfill(events_df, job.lake(lake, table), quarantine, job.run)


@command
def dedup_lake(
    job: Invocation, lake: str, table: str | None = None, where: str | None = None
) -> object:
    """Remove duplicate lake rows caused by retries. --where filters partitions, e.g. 'year = 2024'."""
    return {
        "rows": maintain.deduplicate(
            job.whole_lake(lake, table), job.run.id, where
        ).rows
    }


@command
def compact_lake(
    job: Invocation,
    lake: str,
    table: str | None = None,
    rows_per_file: int = maintain.ROWS_PER_FILE,
    where: str | None = None,
) -> object:
    """Compact each partition's small files into larger ones. --where filters partitions, e.g. 'year = 2024'."""
    partitions_df = maintain.compact(
        job.whole_lake(lake, table), job.run.id, rows_per_file, where
    )
    return {
        "partitions_rewritten": partitions_df.filter(
            col("files") > col("files_needed")
        ).count()
    }


@command
def erase_users(
    job: Invocation,
    users: str,
    lake: str,
    raw: str,
    records: str,
    table: str | None = None,
) -> object:
    """Permanently delete all data for each `user_id` in a Parquet table from the lake, raw zone and records table."""
    return erase.erase_users(
        job.spark.read.parquet(users), job.lake(lake, table), raw, records
    )


@command
def replay_dead_letters(job: Invocation, errors: str, raw: str) -> object:
    """Replay dead letters into the raw zone if they pass validation after legacy fields are renamed."""
    return {"recovered": recover.replay_dead_letters(job.spark, errors, raw).count()}


@command
def reprocess_quarantine(
    job: Invocation, quarantine: str, lake: str, table: str | None = None
) -> object:
    """Append quarantined events with epoch-millisecond timestamps to the lake."""
    return {
        "recovered": recover.reprocess_quarantine(
            quarantine, job.lake(lake, table), job.run
        ).count()
    }


@command
def report(
    job: Invocation,
    name: str,
    lake: str,
    table: str | None = None,
    where: str = "true",
    output: str | None = None,
) -> None:
    """Run a report such as daily-totals or run-audit over the lake, and show it or write it as Parquet."""
    _write_or_show(
        _resolve_choice(name, LAKE_REPORTS)(
            job.lake(lake, table).events().filter(where)
        ),
        output,
    )


@command
def query(job: Invocation, name: str, tables: str, output: str | None = None) -> None:
    """Run a predefined query over a directory of tables, and show its result or write it as Parquet."""
    _write_or_show(_resolve_choice(name, all_queries())(job.spark, tables), output)
