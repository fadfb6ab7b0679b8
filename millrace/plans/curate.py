"""Curation jobs: write valid events to the partitioned lake and quarantine the rest."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import screening
from millrace.operators.reuse import cached
from millrace.run import Run, idempotency_token
from millrace.sources import zones
from millrace.sources.lake import Lake
from millrace.sources.lines import read_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurateCounts:
    """Counts of rows written to the lake and to quarantine."""

    written: int
    quarantined: int


def write_validated(
    validated: DataFrame,
    write_fn: Callable[[DataFrame, str], int],
    quarantine_path: str,
    run: Run,
    job_name: str,
) -> CurateCounts:
    """Pass the valid events and an idempotency token to `write_fn` and quarantine the rest, validating only once."""
    quarantine = zones.quarantine_zone(validated.sparkSession, quarantine_path)
    token = idempotency_token(job_name, run.id)
    with cached(screening.clear_valid_event_text(validated)) as df:
        counts = CurateCounts(
            written=write_fn(screening.filter_valid_events(df), token),
            quarantined=quarantine.append(screening.to_quarantine_rows(df, run), token),
        )
    log.info("Run %s: %s", token, counts)
    return counts


def _append_validated(
    validated: DataFrame, lake: Lake, quarantine_path: str, run: Run, job_name: str
) -> CurateCounts:
    def append(valid_events: DataFrame, token: str) -> int:
        return lake.append(
            screening.to_lake_rows(valid_events, lake.schema, run), token
        )

    return write_validated(validated, append, quarantine_path, run, job_name)


def curate_lines(
    lines: DataFrame,
    lake: Lake,
    quarantine_path: str,
    run: Run,
    job_name: str = "curate",
) -> CurateCounts:
    """Append each non-blank line to its event-date partition, however late it arrives, or quarantine it with a reason."""
    return _append_validated(
        screening.validate_lines(lines, lake.schema),
        lake,
        quarantine_path,
        run,
        job_name,
    )


def curate_table(
    events: DataFrame, lake: Lake, quarantine_path: str, run: Run
) -> CurateCounts:
    """Append each row of a typed, possibly nested table to the lake, or quarantine it with a reason."""
    return _append_validated(
        screening.validate_table(events, lake.schema),
        lake,
        quarantine_path,
        run,
        "curate-table",
    )


def curate(
    spark: SparkSession,
    raw_path: str,
    lake_path: str,
    quarantine_path: str,
    table: str,
    run: Run,
) -> CurateCounts:
    """Curate the JSON Lines files under `raw_path` into the lake at `lake_path`, using the catalog schema of `table`."""
    return curate_lines(
        read_lines(spark, raw_path),
        Lake.from_catalog(spark, lake_path, table),
        quarantine_path,
        run,
    )


def backfill(
    events: DataFrame, lake: Lake, quarantine_path: str, run: Run
) -> CurateCounts:
    """Overwrite the lake partitions covered by a typed event table, so reruns are idempotent."""

    def overwrite_partitions(valid_events: DataFrame, token: str) -> int:
        return lake.replace_partitions(
            screening.to_lake_rows(valid_events, lake.schema, run), token
        )

    return write_validated(
        screening.validate_table(events, lake.schema),
        overwrite_partitions,
        quarantine_path,
        run,
        "backfill",
    )
