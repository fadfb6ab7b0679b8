"""Boundary tests for reports, comparing results on small synthetic inputs with hand-computed values."""

import math
from datetime import date

from millrace.reports import (
    audience,
    journeys,
    lake_health,
    record_changes,
    summaries,
    traffic,
)
from millrace.schemas import PUSHED_BATCH_SCHEMA, STREAM_MESSAGE_SCHEMA
from tests.samples import make_batch, event, make_lake_rows
from tests.support import assert_same_rows, timestamp_at, table

PUT_SCHEMA = "event_id bigint, put_seq bigint, put_at timestamp, price double"
STORED_SCHEMA = "event_id bigint, processed_at timestamp, price double"


def make_user_event(
    user_id: int | None, timestamp, event_type: str | None = "view", **fields
) -> dict:
    return {
        "user_id": user_id,
        "timestamp": timestamp,
        "event_type": event_type,
        **fields,
    }


def test_gap_of_exactly_thirty_minutes_does_not_end_session(spark):
    after_timeout = timestamp_at(60, microseconds=1)
    events_df = make_lake_rows(
        spark,
        make_user_event(1, timestamp_at(0)),
        make_user_event(1, timestamp_at(30), "purchase", value=2.0),
        make_user_event(1, after_timeout),
        make_user_event(1, after_timeout),
    )
    assert_same_rows(
        journeys.user_sessions(events_df),
        [
            (1, timestamp_at(0), timestamp_at(30), 2, 1, 2.0),
            (1, after_timeout, after_timeout, 2, 0, None),
        ],
    )


def test_transitions_break_ties_by_id_nulls_last_and_allow_thirty_minute_gap(spark):
    tied_events = (
        make_user_event(1, timestamp_at(), "a"),
        make_user_event(1, timestamp_at(), "c", event_id=1),
        make_user_event(1, timestamp_at(), "b", event_id=2),
    )
    events_df = make_lake_rows(
        spark,
        *tied_events,
        *tied_events,
        make_user_event(1, timestamp_at(30), "c"),
        make_user_event(1, timestamp_at(31), "c"),
        make_user_event(1, timestamp_at(61, microseconds=1))
    )
    expected = [
        ("c", "b", 1, 0.5),
        ("b", "a", 1, 1.0),
        ("a", "c", 1, 1.0),
        ("c", "c", 1, 0.5),
    ]
    assert_same_rows(journeys.event_transitions(events_df), expected)


def test_funnel_ignores_step_with_same_timestamp_as_previous_step(spark):
    user1_events = make_user_event(1, timestamp_at(0)), make_user_event(
        1, timestamp_at(0), "click"
    )
    user2_events = (
        make_user_event(2, timestamp_at(0), "cart"),
        make_user_event(2, timestamp_at(1)),
        make_user_event(2, timestamp_at(1, microseconds=1), "click"),
        make_user_event(2, timestamp_at(9), "purchase"),
    )
    expected = [
        (1, "view", 2, None),
        (2, "click", 1, 0.5),
        (3, "cart", 0, 0.0),
        (4, "purchase", 0, None),
    ]
    assert_same_rows(
        journeys.conversion_funnel(make_lake_rows(spark, *user1_events, *user2_events)),
        expected,
    )


def test_attribution_window_is_168_hours_inclusive_and_ties_use_binary_order(spark):
    clicks = [
        make_user_event(1, timestamp_at(), "click", campaign=name)
        for name in ("a", "B")
    ] + [make_user_event(1, timestamp_at(1), "click", campaign="")]
    purchase_times = {
        1.0: timestamp_at(),
        2.0: timestamp_at(hours=168),
        4.0: timestamp_at(hours=168, microseconds=1),
        8.0: timestamp_at(microseconds=-1),
    }
    events_df = make_lake_rows(
        spark,
        *clicks,
        *[
            make_user_event(1, timestamp, "purchase", value=value)
            for value, timestamp in purchase_times.items()
        ]
    )
    assert_same_rows(
        journeys.campaign_attribution(events_df), [("B", 2, 1, 3.0), (None, 2, 1, 12.0)]
    )


def test_user_counts_as_active_for_seven_calendar_days(spark):
    events_df = make_lake_rows(
        spark,
        make_user_event(1, timestamp_at(days=1, microseconds=-1)),
        make_user_event(2, timestamp_at(days=6)),
        make_user_event(2, timestamp_at(days=7)),
    )
    expected = [
        (date(2024, 1, 1), 1, 1, 1),
        (date(2024, 1, 7), 1, 2, 1),
        (date(2024, 1, 8), 1, 1, 0),
    ]
    assert_same_rows(audience.active_users(events_df), expected)


def test_cohort_weeks_start_on_monday_at_midnight(spark):
    sunday = timestamp_at(microseconds=-1)
    previous_monday = date(2023, 12, 25)
    events_df = make_lake_rows(
        spark,
        make_user_event(1, sunday),
        make_user_event(1, timestamp_at()),
        make_user_event(2, sunday),
        make_user_event(3, timestamp_at()),
    )
    expected = [
        (previous_monday, 0, 2, 1.0),
        (previous_monday, 1, 1, 0.5),
        (date(2024, 1, 1), 0, 1, 1.0),
    ]
    assert_same_rows(audience.cohort_retention(events_df), expected)


def test_run_audit_counts_only_strictly_later_writes_as_duplicates(spark):
    writes = [
        ("a", 0, 1),
        ("b", 0, 1),
        ("c", 1, 1),
        ("c", 1, None),
        ("d", 2, 1),
        ("d", 2, 2),
        ("e", 3, None),
    ]
    events_df = make_lake_rows(
        spark,
        *[
            {
                "processing_id": run_id,
                "processed_at": timestamp_at(minute),
                "event_id": event_id,
            }
            for run_id, minute, event_id in writes
        ]
    )
    expected = [
        ("a", 1, 0, False),
        ("b", 1, 0, False),
        ("c", 2, 1, True),
        ("d", 2, 1, False),
        ("e", 1, 0, False),
    ]
    assert_same_rows(
        lake_health.run_audit(events_df).drop("started_at", "partitions"), expected
    )


def test_lateness_is_measured_in_calendar_days(spark):
    events_df = make_lake_rows(
        spark,
        *[
            make_user_event(1, timestamp)
            for timestamp in (
                timestamp_at(microseconds=-1),
                timestamp_at(),
                timestamp_at(hours=23),
                timestamp_at(days=1),
                None,
            )
        ]
    )
    assert_same_rows(
        lake_health.late_arrivals(events_df).drop("event_type"),
        [(-1, 1, 0.25), (0, 2, 0.75), (1, 1, 1.0)],
    )


def test_delivery_gap_must_exceed_one_hour(spark):
    gap_end = timestamp_at(120, microseconds=1)
    events_df = make_lake_rows(
        spark,
        make_user_event(1, timestamp_at(0)),
        make_user_event(1, timestamp_at(60)),
        make_user_event(1, timestamp_at(90), "click"),
        make_user_event(1, gap_end),
    )
    assert_same_rows(
        lake_health.delivery_gaps(events_df),
        [("view", timestamp_at(60), gap_end, 3600.000001)],
    )


def test_column_profile_normalizes_signed_zero_and_nan_and_counts_empty_strings(spark):
    rows = [
        (0.0, "", None),
        (-0.0, "a", None),
        (math.nan, "A", None),
        (math.nan, None, None),
        (math.nan, None, None),
    ]
    expected = [("number", 5, 0, 2, 3), ("text", 5, 2, 3, 1), ("unset", 5, 5, 0, 0)]
    assert_same_rows(
        lake_health.column_profile(
            table(spark, "number double, text string, unset int", rows)
        ),
        expected,
    )


def test_volume_anomaly_must_exceed_five_deviations(spark):
    daily_counts_by_hour = {0: (1, 1, 6), 1: (1, 1, 7), 2: (6, 6, 0)}
    events = [
        make_user_event(1, timestamp_at(days=day, hours=hour))
        for hour in daily_counts_by_hour
        for day in range(3)
        for _ in range(daily_counts_by_hour[hour][day])
    ]
    expected = [
        ("view", timestamp_at(days=2, hours=1), 7, 1.0, 0.0),
        ("view", timestamp_at(days=2, hours=2), 0, 6.0, 0.0),
    ]
    assert_same_rows(
        lake_health.volume_anomalies(
            make_lake_rows(spark, *events), date(2024, 1, 1), 3
        ),
        expected,
    )


def test_rollup_distinguishes_null_values_from_subtotal_nulls(spark):
    events_df = make_lake_rows(
        spark,
        make_user_event(1, timestamp_at(), None, value=math.inf),
        make_user_event(1, timestamp_at(), value=2.0),
        make_user_event(None, timestamp_at(), day=2),
    )
    top_levels_df = (
        summaries.event_rollup(events_df)
        .filter("level < 2")
        .drop("year", "month", "day")
    )
    assert_same_rows(
        top_levels_df,
        [(0, None, 3, 1, 2.0), (1, None, 1, 1, None), (1, "view", 2, 1, 2.0)],
    )


def test_top_users_breaks_ties_by_id_and_includes_anonymous_events_in_total(spark):
    events_df = make_lake_rows(
        spark,
        *[make_user_event(user_id, timestamp_at()) for user_id in (9, 9, 3, 2, None)]
    )
    assert_same_rows(
        summaries.top_users(events_df, 2),
        [("view", 1, 9, 2, 0.4, None), ("view", 2, 2, 1, 0.2, None)],
    )


def test_percentiles_interpolate_between_adjacent_values(spark):
    events_df = make_lake_rows(
        spark, *[{"value": value} for value in (-2.0, -2.0, 4.0, 104.0, math.nan)]
    )
    assert_same_rows(
        summaries.value_percentiles(events_df),
        [("view", 4, -2.0, 104.0, 26.0, 1.0, 89.0, 101.0)],
    )


def test_alarm_requires_failure_rate_above_fifteen_percent_for_two_consecutive_hours(
    spark,
):
    valid_record, invalid_record = make_batch(spark, event(), "junk").first().records
    failures_by_hour = {0: 3, 1: 4, 2: 4, 4: 4}
    rows = [
        (
            hour,
            timestamp_at(hours=hour),
            [invalid_record] * count + [valid_record] * (20 - count),
        )
        for hour, count in failures_by_hour.items()
    ]
    expected = [
        (timestamp_at(hours=hour), 20 - count, count, count / 20, hour == 2)
        for hour, count in failures_by_hour.items()
    ]
    assert_same_rows(
        traffic.ingest_failure_alarms(table(spark, PUSHED_BATCH_SCHEMA, rows)), expected
    )


def test_shard_load_breaks_ties_by_smallest_key_and_maps_null_key_to_default(spark):
    messages = [
        (0, "a", 0),
        (0, "B", 59.999),
        (1, None, 0),
        (1, "default", 0),
        (1, "a", 0),
        (1, "z", 60),
    ]
    rows = [
        (shard, sequence_no, timestamp_at(minute), key, "é".encode())
        for sequence_no, (shard, key, minute) in enumerate(messages)
    ]
    expected = [
        (0, timestamp_at(), 2, 4, 0.4, "B", 1),
        (1, timestamp_at(), 3, 6, 0.6, "default", 2),
        (1, timestamp_at(60), 1, 2, 1.0, "z", 1),
    ]
    assert_same_rows(
        traffic.shard_load(table(spark, STREAM_MESSAGE_SCHEMA, rows)), expected
    )


def test_change_feed_and_version_history_order_by_sequence_not_timestamp(spark):
    stored_df = table(
        spark, STORED_SCHEMA, [(1, None, math.nan), (2, timestamp_at(), None)]
    )
    update_and_revert = [
        (1, 1, timestamp_at(9), math.nan),
        (1, 2, timestamp_at(8), 5.0),
        (1, 3, timestamp_at(7), math.nan),
    ]
    puts_df = table(
        spark,
        PUT_SCHEMA,
        [
            *update_and_revert * 2,
            (2, 4, timestamp_at(1), 0.0),
            (3, 5, timestamp_at(2), None),
            (None, 6, timestamp_at(), 1.0),
        ],
    )
    assert_same_rows(
        record_changes.change_feed(stored_df, puts_df, "event_id", ["price"]),
        [
            (1, "unchanged", 3, math.nan, math.nan),
            (2, "update", 1, None, 0.0),
            (3, "insert", 1, None, None),
        ],
    )
    assert_same_rows(
        record_changes.build_version_history(stored_df, puts_df, "event_id", ["price"])
        .filter("event_id = 1")
        .drop("event_id"),
        [
            (1, math.nan, None, timestamp_at(8)),
            (2, 5.0, timestamp_at(8), timestamp_at(7)),
            (3, math.nan, timestamp_at(7), None),
        ],
    )
