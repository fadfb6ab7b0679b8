"""Event-time sessionization with no limit on lateness.

Spark's session windows require a watermark, which drops late events, and they merge a hot key in a single task.
Here the session table is the state: each batch merges its activity spans with the existing sessions for its keys.
"""

from collections.abc import Iterable
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from millrace.functions.columns import any_of
from millrace.functions.times import DAY, EPOCH, add_duration, time_bucket_index
from millrace.operators.reuse import cached
from millrace.operators.screening import parse_message_events
from millrace.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_spans,
    with_session_start,
)
from millrace.run import Run
from millrace.schemas import BIGINT, BOOLEAN, INSTANT, TEXT, build_schema
from millrace.sources.keyed_table import KeyedTable
from millrace.streaming.runner import StreamRunner

KEY_COLUMN = "partition_key"
MAX_RANGES_IN_FILTER = 32
SESSION_SCHEMA = build_schema(
    partition_key=TEXT,
    session_start=INSTANT,
    session_end=INSTANT,
    events=BIGINT,
    superseded=BOOLEAN,
)


def _session_table(spark: SparkSession, location: str) -> KeyedTable:
    # A session only grows until it is merged into an earlier one, after which its start time is never reused.
    order_by = ("superseded", "events")
    return KeyedTable(
        spark,
        location,
        SESSION_SCHEMA,
        (KEY_COLUMN, "session_start"),
        order_by,
        cluster_by=("session_start",),
    )


def _filter_current_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.filter(~col("superseded")).drop("superseded")


def read_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Read the current sessions, including those still open."""
    return _filter_current_sessions(_session_table(spark, location).read())


def covering_ranges(days: Iterable[int], most: int) -> list[tuple[int, int]]:
    """Return up to `most` inclusive (first, last) ranges that cover `days`, split at the largest gaps."""
    days = sorted(days)
    split_indices = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])[
        : most - 1
    ]
    return [
        (days[start], days[end - 1])
        for start, end in pairwise(sorted({0, *split_indices, len(days)}))
    ]


def _find_candidate_sessions(
    sessions: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored sessions that share a key with `spans` and fall on or near their dates."""
    days = [
        day
        for (day,) in spans.select(time_bucket_index(col("start"), DAY))
        .distinct()
        .collect()
    ]
    epoch = lit(EPOCH)
    start = col("session_start")
    end = col("session_end")
    overlaps_range = any_of(
        (end >= add_duration(epoch, first * DAY - gap))
        & (start <= add_duration(epoch, last * DAY + DAY + 2 * gap))
        for first, last in covering_ranges(days, MAX_RANGES_IN_FILTER)
    )
    return sessions.filter(overlaps_range).join(
        spans.select(KEY_COLUMN).distinct(), KEY_COLUMN, "left_semi"
    )


def compute_session_changes(
    sessions: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions created, extended or merged by new spans, plus tombstones for `superseded` sessions."""
    existing = sessions.withColumnsRenamed(
        {"session_start": "start", "session_end": "end"}
    ).withColumn("is_new", lit(False))
    all_spans = with_session_start(
        existing.unionByName(spans.withColumn("is_new", lit(True))), KEY_COLUMN, gap
    )
    merged = all_spans.groupBy(KEY_COLUMN, "session_start").agg(
        F.max("end").alias("session_end"),
        F.sum("events").alias("events"),
        bool_or("is_new").alias("is_new"),
    )
    superseded = all_spans.filter(
        ~col("is_new") & (col("start") != col("session_start"))
    )
    changed = (
        merged.filter("is_new").drop("is_new").withColumn("superseded", lit(False))
    )
    return changed.union(
        superseded.select(KEY_COLUMN, "start", "end", "events", lit(True))
    )


def stream_sessions(
    messages: DataFrame,
    location: str,
    runner: StreamRunner,
    gap: timedelta = SESSION_GAP,
) -> None:
    """Maintain sessions per key, ending each after more than `gap` of inactivity. Ignore messages without a key."""

    def upsert_sessions(events: DataFrame, run: Run) -> None:
        table = _session_table(events.sparkSession, location)
        with cached(
            aggregate_activity_spans(
                events, KEY_COLUMN, gap, count("*").alias("events")
            )
        ) as spans:
            existing = _filter_current_sessions(
                table.read(
                    lambda sessions: _find_candidate_sessions(sessions, spans, gap)
                )
            )
            table.put(compute_session_changes(existing, spans, gap), run.id)

    runner.run(
        parse_message_events(messages).select(KEY_COLUMN, "timestamp"), upsert_sessions
    )
