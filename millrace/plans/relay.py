"""Enrich stream messages, archive them by date and republish them with their original keys."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from millrace.functions.paths import date_partition_columns
from millrace.functions.payloads import routing_key
from millrace.operators.enrichment import enrich_messages, with_profiles
from millrace.operators.messages import to_outgoing_messages
from millrace.operators.reuse import cached
from millrace.run import Run, idempotency_token
from millrace.session import CountedDataFrame
from millrace.sources import zones
from millrace.sources.broker import MessageSink

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RelayCounts:
    """Number of archived and dead-lettered messages."""

    archived: int
    undecodable: int


def _filter_decodable(enriched: DataFrame) -> DataFrame:
    return enriched.filter(col("reason").isNull())


def _to_archive_rows(enriched: DataFrame, timestamp: Column) -> DataFrame:
    return _filter_decodable(enriched).withColumns(date_partition_columns(timestamp))


def _to_dead_letter_rows(enriched: DataFrame) -> DataFrame:
    return enriched.filter(col("reason").isNotNull()).withColumns(
        date_partition_columns(col("arrived_at"))
    )


def _republish(
    enriched: DataFrame, sink: MessageSink, dead_letter_path: str, token: str
) -> int:
    """Publish decodable messages with their original keys, dead-letter the rest, and return the dead-letter count."""
    sink.append(
        to_outgoing_messages(
            _filter_decodable(enriched), routing_key(col("partition_key")), col("line")
        ),
        token,
    )
    return zones.undecodable_zone(enriched.sparkSession, dead_letter_path).append(
        _to_dead_letter_rows(enriched), token
    )


def relay(
    messages: DataFrame,
    sink: MessageSink,
    archive_path: str,
    dead_letter_path: str,
    run: Run,
) -> RelayCounts:
    """Archive the enriched payloads in the run's date partition, then publish the same payloads."""
    spark = messages.sparkSession
    processing_time = lit(run.clock)
    token = idempotency_token("relay", run.id)
    with cached(enrich_messages(messages, processing_time)) as enriched:
        archived_count = zones.dated_archive(spark, archive_path).append(
            _to_archive_rows(enriched, processing_time), token
        )
        counts = RelayCounts(
            archived_count, _republish(enriched, sink, dead_letter_path, token)
        )
    log.info("Run %s: %s", token, counts)
    return counts


def relay_profiles(
    messages: DataFrame,
    profiles: CountedDataFrame,
    sink: MessageSink,
    dead_letter_path: str,
    run: Run,
) -> None:
    """Enrich each message with its user's purchase profile and republish it."""
    with cached(with_profiles(messages, profiles)) as enriched:
        undecodable_count = _republish(
            enriched, sink, dead_letter_path, idempotency_token("profiles", run.id)
        )
    log.info("Run %s: %d undecodable", run.id, undecodable_count)


def rebuild_archive(
    messages: DataFrame, archive_path: str, dead_letter_path: str, run_id: str
) -> RelayCounts:
    """Overwrite only the partitions for the messages' arrival dates, using arrival time as the processing time."""
    spark = messages.sparkSession
    processing_time = col("arrived_at")
    token = idempotency_token("rebuild", run_id)
    with cached(enrich_messages(messages, processing_time)) as enriched:
        return RelayCounts(
            zones.dated_archive(spark, archive_path).replace_partitions(
                _to_archive_rows(enriched, processing_time), token
            ),
            zones.undecodable_zone(spark, dead_letter_path).replace_partitions(
                _to_dead_letter_rows(enriched), token
            ),
        )
