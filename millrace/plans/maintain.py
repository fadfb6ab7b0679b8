"""Lake maintenance: deduplication, upserting corrections and small-file compaction."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from millrace.operators import screening
from millrace.operators.keyed import deduplicate_events, first_per_key, last_per_key
from millrace.operators.lookup import find_hot_keys, skew_aware_join
from millrace.operators.reuse import cached, measured
from millrace.plans.curate import CurateCounts, write_validated
from millrace.run import Run, idempotency_token
from millrace.session import (
    CountedDataFrame,
    checkpoint_dataframe,
    get_shuffle_partitions,
    materialize_and_count,
)
from millrace.sources.lake import FILE, Lake

ID_COLUMN = "event_id"
ARRIVAL_ORDER = ("landed_at", "line_id", "object_key")
ROWS_PER_FILE = 2_000_000
APPEND_NEW_JOB_NAME = "append-new"


@dataclass(frozen=True)
class DeduplicationResult:
    """The number of `rows` left in the rewritten partitions, and the `repeated` events with their `copies` count."""

    rows: int
    repeated: DataFrame


def _validate_lines_with_ids(lines: DataFrame, lake: Lake) -> DataFrame:
    return screening.require_event_id(screening.validate_lines(lines, lake.schema))


def _key_by_event_id(events: DataFrame) -> DataFrame:
    return events.select(f"event.{ID_COLUMN}", "event", *ARRIVAL_ORDER)


def append_new_events(
    lines: DataFrame, lake: Lake, quarantine_path: str, run: Run
) -> CurateCounts:
    """Append the earliest-arriving record for each event id not already in the lake.

    Only the lake's id column is read, and it is not shuffled if the new ids are small enough to broadcast.
    """
    existing_ids = lake.create().recover().read().select(ID_COLUMN).distinct()

    def append_if_absent(events: DataFrame, token: str) -> int:
        earliest = first_per_key(_key_by_event_id(events), [ID_COLUMN], ARRIVAL_ORDER)
        with measured(screening.to_lake_rows(earliest, lake.schema, run)) as candidates:
            matched_ids = existing_ids.join(
                candidates.select(ID_COLUMN), ID_COLUMN, "left_semi"
            )
            return lake.append(
                candidates.join(matched_ids, ID_COLUMN, "left_anti"), token
            )

    return write_validated(
        _validate_lines_with_ids(lines, lake),
        append_if_absent,
        quarantine_path,
        run,
        APPEND_NEW_JOB_NAME,
    )


def merge_corrections(
    lines: DataFrame, lake: Lake, quarantine_path: str, run: Run
) -> CurateCounts:
    """Upsert the latest-arriving record for each event id, replacing all rows with that id across partitions.

    Scans the id column to find the affected files, and rewrites only those.
    """
    existing_ids = lake.create().recover().read().select(ID_COLUMN, lake.file_name())
    hot_ids = find_hot_keys(existing_ids, ID_COLUMN)

    def upsert_events(events: DataFrame, token: str) -> int:
        latest = last_per_key(_key_by_event_id(events), [ID_COLUMN], ARRIVAL_ORDER)
        with measured(screening.to_lake_rows(latest, lake.schema, run)) as updates:
            stale_rows = skew_aware_join(
                existing_ids, updates.select(ID_COLUMN), ID_COLUMN, "left_semi", hot_ids
            )
            stale_files = materialize_and_count(stale_rows.select(FILE).distinct())
            unchanged_rows = skew_aware_join(
                lake.read_files(stale_files),
                updates.select(ID_COLUMN),
                ID_COLUMN,
                "left_anti",
                hot_ids,
            )
            return lake.replace_files(
                stale_files,
                unchanged_rows.unionByName(updates, allowMissingColumns=True),
                token,
            )

    return write_validated(
        _validate_lines_with_ids(lines, lake),
        upsert_events,
        quarantine_path,
        run,
        "merge-corrections",
    )


def deduplicate(
    lake: Lake, run_id: str, where: str | None = None
) -> DeduplicationResult:
    """Remove duplicate events, keeping the earliest-written row of each.

    `where` is a predicate on the partition columns that limits the scope, e.g. to recent days.
    """
    files = materialize_and_count(lake.recover().files(where).select(FILE))
    with cached(
        deduplicate_events(lake.read_files(files).drop(FILE, "_row"))
    ) as deduplicated:
        duplicates = checkpoint_dataframe(deduplicated.filter(col("copies") > 1))
        return DeduplicationResult(
            lake.replace_files(
                files, deduplicated, idempotency_token("deduplicate", run_id)
            ),
            duplicates,
        )


def compact(
    lake: Lake,
    run_id: str,
    rows_per_file: int = ROWS_PER_FILE,
    where: str | None = None,
) -> DataFrame:
    """Compact partitions that have more files than their row count requires, optionally filtered by `where`.

    Large partitions are split into one task per output file, and concurrently appended files are not modified.
    Returns each inspected partition with its `rows`, original `files` count and `files_needed`.
    """
    partition_window = Window.partitionBy(*lake.partition_by)
    partition_totals = {
        "files": count("*").over(partition_window),
        "rows": F.sum("count").over(partition_window),
    }
    files = lake.recover().files(where).withColumns(partition_totals)
    files = checkpoint_dataframe(
        files.withColumn("files_needed", ceil(col("rows") / rows_per_file))
    )
    files_to_compact = files.filter(col("files") > col("files_needed"))
    total_files, total_rows = files_to_compact.agg(count("*"), F.sum("count")).first()
    if total_files:
        small_files = CountedDataFrame(
            files_to_compact.select(FILE, col("files_needed").alias("_needed")),
            total_files,
        )
        num_tasks = max(get_shuffle_partitions(lake.spark), total_rows // rows_per_file)
        file_bucket = pmod(xxhash64(FILE, "_row"), col("_needed"))
        compacted = lake.read_files(small_files).repartition(
            num_tasks, *lake.partition_by, file_bucket
        )
        replace(lake, rebalance=False).replace_files(
            small_files, compacted, idempotency_token("compact", run_id)
        )
    return files.select(*lake.partition_by, "rows", "files", "files_needed").distinct()
