"""Publish records downstream as JSON messages, and store rejected records with a reason."""

import logging
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from millrace.operators.messages import (
    encode_messages,
    encode_document_messages,
    to_outgoing_messages,
    explode_publish_requests,
)
from millrace.operators.reuse import cached
from millrace.run import idempotency_token
from millrace.sources import zones
from millrace.sources.broker import MessageSink

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishConfig:
    """The message sink, the path for rejected records, and the maximum body size the stream accepts."""

    stream: MessageSink
    rejects: str
    max_bytes: int | None = None


@dataclass(frozen=True)
class PublishCounts:
    """Number of published and rejected records."""

    published: int
    failed_record_count: int


def _publish_messages(
    messages: DataFrame, config: PublishConfig, token: str
) -> PublishCounts:
    rejects_zone = zones.unsent_zone(messages.sparkSession, config.rejects)
    is_valid = col("reason").isNull()
    counts = PublishCounts(
        published=config.stream.append(
            to_outgoing_messages(messages.filter(is_valid), col("key"), col("body")),
            token,
        ),
        failed_record_count=rejects_zone.append(messages.filter(~is_valid), token),
    )
    log.info("Run %s: %s", token, counts)
    return counts


def publish(
    records: DataFrame, key: Column, config: PublishConfig, run_id: str
) -> PublishCounts:
    """Publish each row, with all its columns, under `key` or the default key. Messages are not shuffled by key."""
    # Without a size limit, rejection depends only on the key, so rescanning is cheaper than caching every body.
    maybe_cached = nullcontext if config.max_bytes is None else cached
    with maybe_cached(encode_messages(records, key, config.max_bytes)) as messages:
        return _publish_messages(messages, config, idempotency_token("publish", run_id))


def publish_requests(
    requests: DataFrame, config: PublishConfig, run_id: str
) -> PublishCounts:
    """Publish every record in the requests, keyed by event type."""
    return publish(
        explode_publish_requests(requests),
        col("event_type"),
        config,
        idempotency_token("requests", run_id),
    )


def publish_documents(
    requests: DataFrame, config: PublishConfig, run_id: str
) -> PublishCounts:
    """Publish every record in JSON documents of the form `{"records": [...]}` unmodified, keyed by event type."""
    with cached(encode_document_messages(requests, config.max_bytes)) as messages:
        return _publish_messages(
            messages, config, idempotency_token("publish-documents", run_id)
        )
