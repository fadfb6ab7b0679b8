"""Sessionization and inactivity gap detection.

Events are first aggregated to one span per key and time bucket. Partial aggregation runs before the
shuffle, so downstream windows see at most one row per bucket, even for hot keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from millrace.functions.times import to_micros, micros_between, time_bucket_index

SESSION_GAP = timedelta(minutes=30)


def aggregate_activity_spans(
    events: DataFrame, key: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Return the activity `start` and `end` per key and time bucket. Inactivity within a bucket cannot exceed `gap`."""
    valid_events = events.filter(col(key).isNotNull() & col("timestamp").isNotNull())
    buckets = valid_events.groupBy(
        key, time_bucket_index(col("timestamp"), gap).alias("slot")
    )
    return buckets.agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), *aggregates
    ).drop("slot")


def with_inactivity_gap(spans: DataFrame, key: str) -> DataFrame:
    """Add `silent_since`, the latest end of the key's earlier spans, and `silence`, the gap since then in microseconds."""
    preceding_spans = (
        Window.partitionBy(key)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_end = spans.withColumn(
        "silent_since", F.max("end").over(preceding_spans)
    )
    return with_previous_end.withColumn(
        "silence", micros_between(col("silent_since"), col("start"))
    )


def with_session_start(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add the `session_start` shared by spans that overlap or are at most `gap` apart."""
    is_new_session = col("silence").isNull() | (col("silence") > to_micros(gap))
    session_start = F.max(when(is_new_session, col("start"))).over(
        Window.partitionBy(key).orderBy("start")
    )
    return (
        with_inactivity_gap(spans, key)
        .withColumn("session_start", session_start)
        .drop("silent_since", "silence")
    )
