"""Helpers that replay captured tables as the files, lakes and streams the jobs expect, without modifying rows."""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    format_string,
    lit,
    md5,
    spark_partition_id,
    unix_micros,
    xxhash64,
)

from millrace.run import Run
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.lake import Lake
from millrace.sources.named_files import write_text_files
from millrace.sources.tables import read_table
from millrace.sources.task_files import resolve_task_folder
from millrace.streaming.runner import StreamRunner

# A fixed run ID and clock keep replays deterministic.
RUN = Run("run-0001", datetime(2024, 2, 1, tzinfo=UTC))


def create_empty_lake(spark: SparkSession, folder: str, work_dir: str) -> Lake:
    """Create an empty lake with the `lake_events` schema."""
    return Lake(
        spark, f"{work_dir}/lake", read_table(spark, folder, "lake_events").schema
    ).create()


def create_seeded_lake(spark: SparkSession, folder: str, work_dir: str) -> Lake:
    """Create a lake seeded with `lake_events`."""
    events = read_table(spark, folder, "lake_events")
    lake = Lake(spark, f"{work_dir}/lake", events.schema)
    lake.append(events)
    return lake


def create_seeded_record_table(
    spark: SparkSession, folder: str, work_dir: str
) -> KeyedTable:
    """Create a key-value table seeded with `stored_records`."""
    records = read_table(spark, folder, "stored_records")
    table = KeyedTable(
        spark,
        f"{work_dir}/records",
        records.schema,
        keys=("event_id",),
        order=("processed_at",),
    )
    table.restore(records)
    return table


def in_catalog(lake: Lake) -> Lake:
    """Register the lake in the catalog under a unique table name."""
    return lake.register(f"events_{uuid4().hex}")


def write_raw_files(spark: SparkSession, folder: str, work_dir: str) -> str:
    """Write `raw_lines` as JSON Lines files and return their location."""
    location = f"{work_dir}/raw"
    read_table(spark, folder, "raw_lines").select("line").write.text(location)
    return location


def is_early_arrival(df: DataFrame, column: str) -> Column:
    """Return a predicate matching rows that arrived in the first half of the table's time range."""
    arrival_micros = unix_micros(column)
    earliest, latest = df.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    return lit(True) if earliest is None else arrival_micros <= (earliest + latest) // 2


def is_in_first_split(*columns: str) -> Column:
    """Return a hash-based predicate matching about half the rows, for sources with no delivery order."""
    return xxhash64(*columns) < 0


def split_deliveries(df: DataFrame, is_early: Column) -> tuple[DataFrame, DataFrame]:
    """Split the rows into the batches delivered before and after a restart."""
    return df.filter(is_early), df.filter(~is_early)


def simulate_raw_file_arrivals(
    spark: SparkSession, folder: str, work_dir: str
) -> Iterator[str]:
    """Write `raw_lines` in two batches, one file per object key, yielding the location after each batch.

    A file whose lines span multiple Spark partitions is written in several parts.
    """
    location = f"{work_dir}/raw"
    sort_columns = ("object_key", "line_id")
    file_name = format_string("%s-%d.jsonl", md5("object_key"), spark_partition_id())
    text = concat_ws("", "line", lit("\n"))
    for lines in split_deliveries(
        read_table(spark, folder, "raw_lines"), is_in_first_split("object_key")
    ):
        sorted_lines = lines.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        write_text_files(
            sorted_lines, resolve_task_folder(spark, location), file_name, text
        )
        yield location


def create_stream_runner(work_dir: str) -> StreamRunner:
    """Create a runner that uses the fixed clock and stops after processing all available data."""
    return StreamRunner(f"{work_dir}/checkpoint", clock=RUN.clock)


def run_with_restart[T](
    df: DataFrame,
    is_early: Column,
    work_dir: str,
    job: Callable[[DataFrame, StreamRunner], T],
) -> T:
    """Run a streaming job on the early rows, then append the rest and restart it from its checkpoint."""
    input_dir = f"{work_dir}/inbox"
    runner = create_stream_runner(work_dir)
    for batch in split_deliveries(df, is_early):
        batch.write.parquet(input_dir, mode="append")
        result = job(runner.follow(df.sparkSession, input_dir, df.schema), runner)
    return result
