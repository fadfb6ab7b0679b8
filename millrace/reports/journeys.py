"""User journey reports. All are skew-resistant: a hot user's events are never sent to a single task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from millrace.functions.numbers import finite_or_null
from millrace.functions.times import to_micros, micros_between
from millrace.operators.ordered import (
    SLICE,
    compute_slice_boundaries,
    with_skew_aware_slices,
    with_previous_value,
    with_running_aggregates,
    with_slices,
)
from millrace.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_spans,
    with_session_start,
)
from millrace.reports.audience import user_events

PURCHASE_FUNNEL = ("view", "click", "cart", "purchase")
ATTRIBUTION_WINDOW = timedelta(days=7)


def _with_time_slices(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Assign time slices to `df`, computing the boundaries from its cheaper, unaggregated `source_df`."""
    position = unix_micros("timestamp")
    return with_slices(df, position, compute_slice_boundaries(source_df, position))


def _is_purchase() -> Column:
    return col("event_type") == "purchase"


def _purchase_value() -> Column:
    return F.sum(when(_is_purchase(), finite_or_null(col("value"))))


def user_sessions(lake: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return event and purchase totals per user session. A session ends after more than `gap` of inactivity."""
    totals = {
        "events": count("*"),
        "purchases": count_if(_is_purchase()),
        "purchase_value": _purchase_value(),
    }
    spans = aggregate_activity_spans(
        lake, "user_id", gap, *[total.alias(name) for name, total in totals.items()]
    )
    sessions = with_session_start(spans, "user_id", gap).groupBy(
        "user_id", "session_start"
    )
    return sessions.agg(
        F.max("end").alias("session_end"), *[F.sum(name).alias(name) for name in totals]
    )


def _funnel_progress_per_slice(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Build a state transition array per user and slice: entering with `i` steps completed ends with `done[i]`."""
    timestamp = col("timestamp")
    slice_window = Window.partitionBy("user_id", SLICE)
    num_steps = len(steps)

    def step_column_name(start: int, offset: int) -> str:
        return f"step_{start + offset}_from_{start}"

    def earliest_step_time(start: int, offset: int) -> Column:
        is_later = (
            timestamp > col(step_column_name(start, offset - 1))
            if offset
            else lit(True)
        )
        return F.min(
            when((col("event_type") == steps[start + offset]) & is_later, timestamp)
        ).over(slice_window)

    def steps_completed(start: int) -> Column:
        reached = [
            F.min(step_column_name(start, offset)).isNotNull().cast("int")
            for offset in range(num_steps - start)
        ]
        return sum(reached, lit(start))

    for offset in range(num_steps):
        events = events.withColumns(
            {
                step_column_name(start, offset): earliest_step_time(start, offset)
                for start in range(num_steps - offset)
            }
        )
    return events.groupBy("user_id", SLICE).agg(
        array(*map(steps_completed, range(num_steps + 1))).alias("done")
    )


def conversion_funnel(
    lake: DataFrame, steps: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count the users who complete each funnel step strictly after the previous one.

    Each of a user's time slices is aggregated independently, for every possible starting state.
    Folding over these small transition arrays in slice order gives the user's progress without a join.
    """
    events = (
        user_events(lake)
        .filter(col("event_type").isin(*steps))
        .select("user_id", "timestamp", "event_type")
    )
    transitions = _funnel_progress_per_slice(
        _with_time_slices(events.distinct(), events), steps
    )
    sorted_transitions = sort_array(collect_list(struct(SLICE, "done")))
    final_state = aggregate(
        sorted_transitions, lit(0), lambda state, transition: transition["done"][state]
    )
    progress = transitions.groupBy("user_id").agg(final_state.alias("done"))

    counts = progress.agg(
        array(*[count_if(col("done") > index) for index in range(len(steps))]).alias(
            "counts"
        )
    )
    index = col("index")
    return counts.select("counts", posexplode("counts").alias("index", "users")).select(
        (index + 1).alias("step"),
        lit(list(steps))[index].alias("event_type"),
        "users",
        try_divide("users", get("counts", index - 1)).alias("conversion"),
    )


def campaign_attribution(
    lake: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute purchases, buyers and value to the last campaign clicked within `window`, or to null if none."""
    timestamp = col("timestamp")
    clicked = col("clicked")
    click = col("click")
    is_click = (col("event_type") == "click") & (col("campaign") != "")
    is_attributable = col("user_id").isNotNull() & timestamp.isNotNull()
    totals = [
        count_if(_is_purchase()).alias("purchases"),
        _purchase_value().alias("value"),
    ]

    events = lake.filter(is_attributable & (is_click | _is_purchase()))
    per_timestamp = events.groupBy(
        "user_id", timestamp, when(is_click, col("campaign")).alias("clicked")
    ).agg(*totals)
    # The minimum of this struct is the latest click, with ties broken by the smallest campaign.
    ranked_click = when(
        clicked.isNotNull(),
        struct((-unix_micros(timestamp)).alias("rank"), clicked, timestamp),
    )
    sliced = _with_time_slices(per_timestamp.withColumn("click", ranked_click), events)
    attributable = with_running_aggregates(sliced, "user_id", "timestamp", click=F.min)
    unattributable = (
        lake.filter(~is_attributable & _is_purchase()).groupBy("user_id").agg(*totals)
    )

    campaign = when(
        micros_between(click["timestamp"], timestamp) <= to_micros(window),
        click["clicked"],
    )
    purchases = attributable.filter(col("purchases") > 0).unionByName(
        unattributable, allowMissingColumns=True
    )
    return purchases.groupBy(campaign.alias("campaign")).agg(
        F.sum("purchases").alias("purchases"),
        count_distinct("user_id").alias("buyers"),
        F.sum("value").alias("total_value"),
    )


def event_transitions(lake: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count transitions between consecutive event types within a session. Redelivered events are deduplicated."""
    timestamp = col("timestamp")
    event_type = col("event_type")
    previous = col("previous")
    events = (
        user_events(lake)
        .filter(event_type.isNotNull())
        .select("user_id", timestamp, "event_id", event_type)
    )
    order_by = [timestamp, asc_nulls_last("event_id"), event_type]
    sliced = with_skew_aware_slices(
        events.distinct(), events, unix_micros(timestamp), col("event_id")
    )
    pairs = with_previous_value(
        sliced, "user_id", order_by, struct(timestamp, event_type)
    )
    session_pairs = pairs.filter(
        micros_between(previous["timestamp"], timestamp) <= to_micros(gap)
    )
    counts = session_pairs.groupBy(
        previous["event_type"].alias("from_type"), event_type.alias("to_type")
    ).agg(count("*").alias("transitions"))
    return counts.withColumn(
        "share",
        col("transitions") / F.sum("transitions").over(Window.partitionBy("from_type")),
    )
