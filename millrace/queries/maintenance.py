"""Queries that write `lake_events` to a partitioned lake and then read or modify it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, pmod, struct, xxhash64

from millrace.functions.numbers import finite_or_null
from millrace.functions.paths import safe_partition_value
from millrace.plans import curate, maintain
from millrace.queries import replay
from millrace.queries.replay import RUN
from millrace.run import Run
from millrace.schemas import BIGINT, DATE_PARTS_SCHEMA, TEXT, build_schema
from millrace.session import new_scratch_dir
from millrace.sources.lake import Lake
from millrace.sources.tables import read_for_parsing, read_table

EVENT_CONTENT_COLUMNS = ("event_id", "event_type", "timestamp", "user_id", "value")
APPENDS_BEFORE_COMPACTION = 3


def scan_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Read cart and purchase events from 28 December 2023 to 3 January 2024 through the catalog."""
    lake = replay.in_catalog(
        replay.create_seeded_lake(spark, folder, new_scratch_dir(spark))
    )
    return lake.scan(["cart", "purchase"], date(2023, 12, 28), date(2024, 1, 3))


def append_new_events(spark: SparkSession, folder: str) -> DataFrame:
    """Append raw events whose ID is not yet in the lake and return the appended rows."""
    work_dir = new_scratch_dir(spark)
    run = Run(clock=RUN.clock)
    lake = replay.create_seeded_lake(spark, folder, work_dir)
    maintain.append_new_events(
        read_for_parsing(spark, folder, "raw_lines"),
        lake,
        f"{work_dir}/quarantine",
        run,
    )
    return lake.written_by(maintain.APPEND_NEW_JOB_NAME, run.id).select(
        *EVENT_CONTENT_COLUMNS, *DATE_PARTS_SCHEMA.names
    )


def merge_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert raw events into the lake by event ID and return the full lake."""
    work_dir = new_scratch_dir(spark)
    lake = replay.create_seeded_lake(spark, folder, work_dir)
    maintain.merge_corrections(
        read_for_parsing(spark, folder, "raw_lines"),
        lake,
        f"{work_dir}/quarantine",
        RUN,
    )
    return lake.read().select(
        *EVENT_CONTENT_COLUMNS, "processing_id", *DATE_PARTS_SCHEMA.names
    )


def dedup_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the lake and return each remaining row with its original occurrence count in `copies`."""
    events = read_table(spark, folder, "lake_events")
    lake = Lake(spark, new_scratch_dir(spark), events.schema, keep_empty_type=True)
    lake.append(events)
    row_struct = struct(*events.columns).alias("row")
    duplicate_counts = maintain.deduplicate(lake, RUN.id).repeated.select(
        row_struct, "copies"
    )
    deduplicated = (
        lake.read().select("*", row_struct).join(duplicate_counts, "row", "left")
    )
    return deduplicated.drop("row").fillna({"copies": 1})


def compact_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a lake written in several appends and return per-partition statistics."""
    events = read_table(spark, folder, "lake_events")
    lake = Lake(spark, new_scratch_dir(spark), events.schema)
    for batch_index in range(APPENDS_BEFORE_COMPACTION):
        lake.append(
            events.filter(
                pmod(xxhash64("processing_id"), APPENDS_BEFORE_COMPACTION)
                == batch_index
            )
        )

    partition = struct(*lake.partition_by).alias("partition")
    stats_before = maintain.compact(lake, RUN.id).select(
        partition, col("files").alias("files_before")
    )
    sanitized_partition = partition.withField(
        "event_type", safe_partition_value(col("event_type"))
    ).alias("partition")
    stats_after = (
        lake.read()
        .groupBy(*lake.partition_by, sanitized_partition)
        .agg(
            count("*").alias("row_count"),
            count_distinct("processing_id").alias("runs"),
            F.sum(finite_or_null(col("value"))).alias("total_value"),
            count_distinct("_metadata.file_name").alias("files_after"),
        )
    )
    partition_stats = stats_after.join(stats_before, "partition")
    return partition_stats.select(
        *lake.partition_by,
        "row_count",
        "runs",
        "total_value",
        "files_before",
        "files_after",
    )


def backfill_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an empty lake from the typed `events` table and read it back."""
    work_dir = new_scratch_dir(spark)
    lake = replay.create_empty_lake(spark, folder, work_dir)
    events = read_table(spark, folder, "events").withColumnRenamed("ts", "timestamp")
    curate.backfill(events, lake, f"{work_dir}/quarantine", RUN)
    return lake.read()


def evolve_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Add three columns to the catalog table, append the nested events, and read all files with the evolved schema."""
    work_dir = new_scratch_dir(spark)
    new_columns = build_schema(device_os=TEXT, props_k=BIGINT, props_page=TEXT)
    lake = replay.in_catalog(
        replay.create_seeded_lake(spark, folder, work_dir)
    ).with_columns(new_columns)
    curate.curate_table(
        read_table(spark, folder, "nested_events"), lake, f"{work_dir}/quarantine", RUN
    )
    return lake.events().select(
        *EVENT_CONTENT_COLUMNS, "campaign", "processing_id", *new_columns.names
    )
