"""Ingest pushed message batches, routing each message to the raw zone or the dead-letter zone."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from millrace.operators.reuse import cached
from millrace.operators.routing import (
    select_dead_letters,
    raw_events,
    route_batches,
    route_requests,
)
from millrace.run import idempotency_token
from millrace.session import checkpoint_dataframe
from millrace.sources import zones

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestCounts:
    """Number of messages written to the raw zone and to the dead-letter zone."""

    processed: int
    failed: int


def _write_routed_messages(
    routed: DataFrame, raw_path: str, dead_letter_path: str, token: str
) -> IngestCounts:
    counts = IngestCounts(
        processed=zones.raw_zone(routed.sparkSession, raw_path).append(
            raw_events(routed), token
        ),
        failed=zones.dead_letter_zone(routed.sparkSession, dead_letter_path).append(
            select_dead_letters(routed), token
        ),
    )
    log.info("Run %s: %s", token, counts)
    return counts


def ingest(
    batches: DataFrame,
    raw_path: str,
    dead_letter_path: str,
    run_id: str,
    journal_path: str | None = None,
) -> IngestCounts:
    """Write every message exactly once. Invalid messages never fail the run, but write errors do.

    Raw events are stored unmodified. If `journal_path` is set, each event's source batch and position are recorded there.
    """
    token = idempotency_token("ingest", run_id)
    with cached(route_batches(batches)) as routed:
        counts = _write_routed_messages(routed, raw_path, dead_letter_path, token)
        if journal_path:
            zones.landing_journal(batches.sparkSession, journal_path).append(
                routed.filter(col("route") == "raw"), token
            )
    return counts


def ingest_requests(
    documents: DataFrame, raw_path: str, dead_letter_path: str, run_id: str
) -> DataFrame:
    """Ingest batches from JSON documents and return the `processed` and `failed` counts for each `object_key`."""
    is_raw = col("route") == "raw"
    with cached(route_requests(documents)) as routed:
        _write_routed_messages(
            routed,
            raw_path,
            dead_letter_path,
            idempotency_token("ingest-requests", run_id),
        )
        counts = routed.groupBy(col("batch_id").alias("file_id")).agg(
            count_if(is_raw).alias("processed"), count_if(~is_raw).alias("failed")
        )
        return checkpoint_dataframe(
            documents.select("file_id", "object_key")
            .join(counts, "file_id", "left")
            .fillna(0)
        )
