"""Streaming jobs that evaluate each message against a lookback window of recent arrivals.

Each job maintains a narrow arrival log partitioned by hour, and a micro-batch reads only the partitions around its
own time range. A stream-stream join would instead produce every pair of messages for a hot key.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    sha2,
    stack,
    struct,
    unhex,
    unix_micros,
    when,
)

from millrace.functions.times import HOUR, to_micros, add_duration, time_bucket_index
from millrace.operators.messages import to_outgoing_messages
from millrace.operators.ordered import (
    compute_slice_boundaries,
    with_running_aggregates,
    with_slices,
)
from millrace.operators.reuse import cached
from millrace.operators.screening import parse_message_events
from millrace.run import Run
from millrace.schemas import BIGINT, DOUBLE, INSTANT, INT, TEXT, build_schema
from millrace.sources.broker import MessageSink
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.zone import Zone
from millrace.streaming.runner import StreamRunner

MESSAGE_ID_COLUMNS = ["shard", "sequence_no"]
CLICK_WINDOW = timedelta(minutes=30)
ENRICHED_PURCHASE_SCHEMA = build_schema(
    shard=INT,
    sequence_no=BIGINT,
    partition_key=TEXT,
    value=DOUBLE,
    recent_clicks=BIGINT,
    last_click_at=INSTANT,
)


@dataclass(frozen=True)
class _LoggedBatch:
    """An arrival log and the min and max arrival times (epoch microseconds) of the batch just appended to it."""

    log: Zone
    first: int
    last: int

    def read(
        self, lookback: timedelta, lookahead: timedelta = timedelta()
    ) -> DataFrame:
        start = self.first - to_micros(lookback)
        end = self.last + to_micros(lookahead)
        hours = range(start // to_micros(HOUR), end // to_micros(HOUR) + 1)
        partitions = [
            name for name in self.log.folder.children() if name.startswith("hour=")
        ]
        arrivals = self.log.read(
            [name for name in partitions if int(name.removeprefix("hour=")) in hours]
        )
        return arrivals.filter(_arrival_micros().between(start, end)).drop("hour")


def _arrival_micros() -> Column:
    return unix_micros("arrived_at")


def _log_arrivals(
    arrivals: DataFrame, runner: StreamRunner, run: Run
) -> _LoggedBatch | None:
    min_arrival, max_arrival = arrivals.agg(
        F.min(_arrival_micros()), F.max(_arrival_micros())
    ).first()
    if min_arrival is None:
        return None
    by_hour = arrivals.withColumn("hour", time_bucket_index(col("arrived_at"), HOUR))
    log = Zone(
        arrivals.sparkSession,
        f"{runner.checkpoint}/arrivals",
        build_schema(by_hour.schema),
        partition_by=("hour",),
    )
    log.append(by_hour, run.id)
    return _LoggedBatch(log, min_arrival, max_arrival)


def deduplicate_within_gap(arrivals: DataFrame, gap: timedelta) -> DataFrame:
    """Return the IDs of messages with no duplicate in the preceding `gap`, inclusive.

    Duplicates share a `partition_key` and `digest`. Only the first occurrence in a `gap`-sized time bucket can be
    kept, so bursts of duplicates are pre-aggregated before the shuffle.
    """
    dedup_keys = ["partition_key", "digest"]
    buckets = arrivals.groupBy(
        *dedup_keys, time_bucket_index(col("arrived_at"), gap).alias("slot")
    ).agg(
        F.min(struct(_arrival_micros().alias("arrival"), *MESSAGE_ID_COLUMNS)).alias(
            "first"
        ),
        F.max(_arrival_micros()).alias("last_arrival"),
    )
    elapsed = col("first.arrival") - lag("last_arrival").over(
        Window.partitionBy(*dedup_keys).orderBy("slot")
    )
    exceeds_gap = coalesce(elapsed > to_micros(gap), lit(True))
    return (
        buckets.select("first.*", exceeds_gap.alias("passes"))
        .filter("passes")
        .select(*MESSAGE_ID_COLUMNS)
    )


def stream_dedup(
    messages: DataFrame,
    stream: MessageSink,
    runner: StreamRunner,
    within: timedelta = HOUR,
) -> None:
    """Deduplicate messages by key and payload over the lookback window `within`, forwarding the rest unchanged.

    Batches must be in arrival order. Every occurrence, even a dropped duplicate, restarts the window.
    """

    def deduplicate_batch(batch: DataFrame, run: Run) -> None:
        digest = unhex(sha2("payload", 256)).alias("digest")
        if logged := _log_arrivals(
            batch.select(*MESSAGE_ID_COLUMNS, "arrived_at", "partition_key", digest),
            runner,
            run,
        ):
            deduped = batch.join(
                deduplicate_within_gap(logged.read(within), within),
                MESSAGE_ID_COLUMNS,
                "left_semi",
            )
            stream.append(
                to_outgoing_messages(deduped, col("partition_key"), col("payload")),
                run.id,
            )

    runner.run(messages, deduplicate_batch)


def enrich_purchases_with_clicks(events: DataFrame, window: timedelta) -> DataFrame:
    """Enrich each purchase with its key's click count and last click time in the preceding `window`.

    Both bounds are inclusive. Each click increments a running count on arrival and decrements it on expiry, which
    avoids a range join.
    """
    key = col("partition_key")
    arrived_at = col("arrived_at")
    is_purchase = col("event_type") == "purchase"
    clicks = (
        events.filter((col("event_type") == "click") & key.isNotNull())
        .groupBy(key, arrived_at)
        .count()
    )
    expiry = add_duration(arrived_at, window + timedelta(microseconds=1))
    click_deltas = clicks.select(
        key,
        stack(
            lit(2), arrived_at, "count", arrived_at, expiry, -col("count"), lit(None)
        ).alias("arrived_at", "recent_clicks", "last_click_at"),
    )
    purchases = events.filter(is_purchase).select(
        *MESSAGE_ID_COLUMNS, key, "value", arrived_at, lit(0).alias("recent_clicks")
    )
    timeline = click_deltas.unionByName(
        purchases.filter(key.isNotNull()), allowMissingColumns=True
    )
    sliced = with_slices(
        timeline, _arrival_micros(), compute_slice_boundaries(events, _arrival_micros())
    )
    totals = with_running_aggregates(
        sliced, "partition_key", "arrived_at", recent_clicks=F.sum, last_click_at=F.max
    )
    enriched = totals.filter(col("shard").isNotNull()).withColumn(
        "last_click_at", when(col("recent_clicks") > 0, col("last_click_at"))
    )
    return enriched.unionByName(
        purchases.filter(key.isNull()), allowMissingColumns=True
    ).select(*ENRICHED_PURCHASE_SCHEMA.names)


def click_to_purchase(
    messages: DataFrame,
    location: str,
    runner: StreamRunner,
    window: timedelta = CLICK_WINDOW,
) -> KeyedTable:
    """Maintain a table of purchases with their recent clicks. Late-arriving clicks update the affected purchases."""
    table = KeyedTable(
        messages.sparkSession,
        location,
        ENRICHED_PURCHASE_SCHEMA,
        tuple(MESSAGE_ID_COLUMNS),
        order=("recent_clicks",),
    )

    def enrich_batch(batch: DataFrame, run: Run) -> None:
        with cached(batch):
            logged = _log_arrivals(batch, runner, run)
        if logged:
            is_affected = (col("event_type") == "click") | (
                _arrival_micros() >= logged.first
            )
            table.put(
                enrich_purchases_with_clicks(
                    logged.read(window, window).filter(is_affected), window
                ),
                run.id,
            )

    events = parse_message_events(messages).filter(
        col("event_type").isin("click", "purchase")
    )
    runner.run(
        events.select(
            *MESSAGE_ID_COLUMNS, "arrived_at", "partition_key", "event_type", "value"
        ),
        enrich_batch,
    )
    return table
