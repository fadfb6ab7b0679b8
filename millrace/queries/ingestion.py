"""Ingestion jobs and reports over `pushed_batches`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from millrace.functions import open_json
from millrace.functions.payloads import decode_json
from millrace.models.failure_patterns import failure_patterns
from millrace.operators import routing
from millrace.plans import recover
from millrace.plans.ingest import ingest
from millrace.plans.publish import PublishConfig
from millrace.queries import replay
from millrace.queries.replay import RUN
from millrace.reports import traffic
from millrace.schemas import DOUBLE, REQUIRED_FIELDS, build_schema
from millrace.session import new_scratch_dir
from millrace.sources import zones
from millrace.sources.tables import read_table
from millrace.sources.zone import Zone
from millrace.streaming import flows
from millrace.streaming.runner import StreamRunner


def _read_batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pushed_batches")


def _build_dead_letter_zone(spark: SparkSession, folder: str) -> Zone:
    work_dir = new_scratch_dir(spark)
    ingest(
        _read_batches(spark, folder), f"{work_dir}/raw", f"{work_dir}/errors", RUN.id
    )
    return zones.dead_letter_zone(spark, f"{work_dir}/errors")


def ingest_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all batches and return each message's route, read from the journal and the dead-letter zone."""
    work_dir = new_scratch_dir(spark)
    journal = zones.landing_journal(spark, f"{work_dir}/journal")
    dead_letters = zones.dead_letter_zone(spark, f"{work_dir}/errors")
    ingest(
        _read_batches(spark, folder),
        f"{work_dir}/raw",
        dead_letters.location,
        RUN.id,
        journal.location,
    )
    messages = journal.read().unionByName(dead_letters.read(), allowMissingColumns=True)
    return messages.select("batch_id", "position", "route", "reason", "raw_type")


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the batches as a stream, with a restart, and count the messages in the raw and dead-letter zones."""
    batches = _read_batches(spark, folder)
    work_dir = new_scratch_dir(spark)
    raw_zone = zones.raw_zone(spark, f"{work_dir}/raw")
    dead_letters = zones.dead_letter_zone(spark, f"{work_dir}/errors")

    def run_stream(stream: DataFrame, runner: StreamRunner) -> None:
        flows.stream_ingest(stream, raw_zone.location, dead_letters.location, runner)

    replay.run_with_restart(
        batches, replay.is_in_first_split("batch_id"), work_dir, run_stream
    )
    raw_messages = routing.restore_raw_types(raw_zone.read()).select(
        lit("raw").alias("route"), "raw_type"
    )
    messages = (
        dead_letters.read()
        .select("route", "reason")
        .unionByName(raw_messages, allowMissingColumns=True)
    )
    return messages.groupBy("route", "reason", "raw_type").agg(
        count("*").alias("messages")
    )


def ingest_to_downstream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the batches through the end-to-end pipeline, with a restart, and summarize all message outcomes."""
    batches = _read_batches(spark, folder)
    work_dir = new_scratch_dir(spark)
    lake = replay.create_empty_lake(spark, folder, work_dir)
    outbox = zones.outbox(spark, f"{work_dir}/outbox").create()
    reject_zones = {
        "dead_letter": zones.dead_letter_zone(spark, f"{work_dir}/errors"),
        "quarantine": zones.quarantine_zone(spark, f"{work_dir}/quarantine"),
        "publish_rejected": zones.unsent_zone(spark, f"{work_dir}/unsent"),
    }
    dead_letter_path, quarantine_path, unsent_path = (
        zone.create().location for zone in reject_zones.values()
    )

    def run_stream(stream: DataFrame, runner: StreamRunner) -> None:
        flows.ingest_to_downstream(
            stream,
            f"{work_dir}/raw",
            dead_letter_path,
            lake,
            quarantine_path,
            PublishConfig(outbox, unsent_path),
            runner,
        )

    replay.run_with_restart(
        batches, replay.is_in_first_split("batch_id"), work_dir, run_stream
    )
    outcomes = outbox.read().select(
        lit("published").alias("outcome"),
        col("key").alias("partition_key"),
        decode_json(col("value"), build_schema(value=DOUBLE))["value"].alias("value"),
    )
    for outcome, zone in reject_zones.items():
        outcomes = outcomes.unionByName(
            zone.read().select(lit(outcome).alias("outcome")), allowMissingColumns=True
        )
    return outcomes.groupBy("outcome", "partition_key").agg(
        count("*").alias("messages"), F.sum("value").alias("total_value")
    )


def ingest_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all batches and return the dead-lettered messages."""
    return _build_dead_letter_zone(spark, folder).read().drop("received_at")


def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Replay JSON objects rejected for a missing required field, flagging those fixed by renaming as `recovered`."""
    dead_letters = _build_dead_letter_zone(spark, folder)
    recovered = recover.replay_dead_letters(
        spark, dead_letters.location, new_scratch_dir(spark)
    )
    unrecovered = routing.reroute_with_renames(
        recover.get_unrecovered_rejects(dead_letters)
    ).select(*recovered.columns)
    return (
        recovered.union(unrecovered)
        .withColumn("record", open_json.parse(col("payload")))
        .select(
            "batch_id",
            "position",
            (col("route") == "raw").alias("recovered"),
            *[
                open_json.field_as_raw_text(col("payload"), col("record"), name).alias(
                    name
                )
                for name in REQUIRED_FIELDS
            ],
        )
    )


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the processed and failed messages in each batch."""
    return traffic.ingest_counts(_read_batches(spark, folder))


def ingest_failure_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly failure rate and flag an alarm when it exceeds 15% for two consecutive hours."""
    return traffic.ingest_failure_alarms(_read_batches(spark, folder))


def redelivered_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find batches that duplicate an earlier batch under a new ID."""
    return traffic.find_redelivered_batches(_read_batches(spark, folder))


def cluster_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster dead letters into recurring failure patterns, with one example per pattern."""
    return failure_patterns(
        routing.select_dead_letters(routing.route_batches(_read_batches(spark, folder)))
    )
