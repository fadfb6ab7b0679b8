"""Running totals over a message stream, upserted into keyed tables.

These are Spark's stateful aggregations in update mode: tasks pre-aggregate hot keys, and each batch
emits only the rows that changed. There is no watermark, since late messages must never be dropped.
A row's message count increases monotonically, so it also serves as the row's version.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, window

from millrace.functions.open_json import parse_object
from millrace.functions.payloads import routing_key, decode_utf8
from millrace.functions.times import utc_hour
from millrace.operators.reuse import with_column_evaluated_once
from millrace.operators.screening import parse_message_events
from millrace.run import Run
from millrace.schemas import build_schema
from millrace.sources.keyed_table import KeyedTable
from millrace.streaming.runner import StreamRunner


def _upsert_running_totals(
    totals: DataFrame,
    keys: tuple[str, ...],
    count_column: str,
    location: str,
    runner: StreamRunner,
) -> KeyedTable:
    table = KeyedTable(
        totals.sparkSession,
        location,
        build_schema(totals.schema),
        keys,
        (count_column,),
    )

    def upsert_batch(batch: DataFrame, run: Run) -> None:
        # Spark saves a batch's state only if the batch is consumed, so use a new token to avoid skipping replays.
        table.put(batch, uuid4().hex)

    runner.run(totals, upsert_batch, "update")
    return table


def window_totals(
    messages: DataFrame, location: str, runner: StreamRunner
) -> KeyedTable:
    """Maintain the event count and total value per event type and hourly event-time window."""
    grouped = parse_message_events(messages).groupBy(
        utc_hour(col("timestamp")).alias("window_start"), "event_type"
    )
    totals = grouped.agg(
        count("*").alias("events"), F.sum("value").alias("total_value")
    )
    return _upsert_running_totals(
        totals, ("window_start", "event_type"), "events", location, runner
    )


def failure_rate(
    messages: DataFrame, location: str, runner: StreamRunner, alarm_above: float = 0.05
) -> KeyedTable:
    """Track the fraction of messages that are not JSON objects, per 1-hour arrival window sliding every 15 minutes."""
    decoded = messages.select("arrived_at", decode_utf8(col("payload")).alias("text"))
    flagged = with_column_evaluated_once(
        decoded, "is_failed", parse_object(col("text")).isNull()
    )
    window_counts = flagged.groupBy(window("arrived_at", "1 hour", "15 minutes")).agg(
        count("*").alias("messages"), count_if("is_failed").alias("failed")
    )
    rate = col("failed") / col("messages")
    rates = window_counts.select(
        col("window.start").alias("window_start"),
        "messages",
        "failed",
        rate.alias("failure_rate"),
        (rate > alarm_above).alias("alarm"),
    )
    return _upsert_running_totals(
        rates, ("window_start",), "messages", location, runner
    )


def key_state(messages: DataFrame, location: str, runner: StreamRunner) -> KeyedTable:
    """Maintain totals and the latest event per key. A late event adds to the totals but never replaces a newer one."""
    grouped = parse_message_events(messages).groupBy(
        routing_key(col("partition_key")).alias("partition_key")
    )
    state = grouped.agg(
        count("*").alias("events"),
        F.sum("value").alias("total_value"),
        F.max(struct("timestamp", "sequence_no", "shard", "event_type", "value")).alias(
            "newest"
        ),
    )
    latest = col("newest")
    latest_columns = {
        "last_timestamp": latest["timestamp"],
        "last_type": latest["event_type"],
        "last_value": latest["value"],
    }
    return _upsert_running_totals(
        state.withColumns(latest_columns).drop("newest"),
        ("partition_key",),
        "events",
        location,
        runner,
    )
