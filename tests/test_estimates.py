"""Tests that check sketches, sampling, graph algorithms and models against brute-force results or held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from millrace.models.event_types import predict_types
from millrace.models.failure_patterns import failure_patterns
from millrace.models.field_mappings import suggest_mappings
from millrace.models.propensity import purchase_propensity
from millrace.models.segments import COMMON_TYPES, segment_users
from millrace.models.volume import forecast_week
from millrace.operators import routing
from millrace.operators.components import connected_components
from millrace.queries import analytics, curation, ingestion
from millrace.queries.analytics import CUTOFF_TIME
from millrace.reports.audience import sample_users
from millrace.sources.tables import read_table
from tests.samples import make_batch, event, make_lake_rows, make_raw_lines
from tests.support import timestamp_at, to_sorted_tuples, column, table


@pytest.fixture(params=["sample_tables", "awkward", "empty_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_events(folder: str, *required_columns: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/lake_events.parquet").to_pylist()
    return [
        row for row in rows if all(row[name] is not None for name in required_columns)
    ]


def find_connected_components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def test_approx_distinct_users_is_within_five_percent(spark, folder):
    user_ids_by_group = defaultdict(list)
    for row in read_events(folder, "user_id", "timestamp"):
        day = row["timestamp"].date()
        for period, start in {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "all": None,
        }.items():
            user_ids_by_group[row["event_type"], period, start].append(row["user_id"])
    estimates = {
        row[:3]: row for row in analytics.approx_distinct_users(spark, folder).collect()
    }
    assert estimates.keys() == user_ids_by_group.keys()
    for key, user_ids in user_ids_by_group.items():
        assert estimates[key].events == len(user_ids)
        assert estimates[key].approx_users == pytest.approx(
            len(set(user_ids)), rel=0.05, abs=2
        )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    delays = defaultdict(list)
    for row in read_events(folder, "timestamp"):
        delays[row["event_type"]].append(
            (row["processed_at"] - row["timestamp"]).total_seconds()
        )
    rows = analytics.approx_delay_quantiles(spark, folder).collect()
    assert len(rows) == 3 * len(delays)
    for row in rows:
        sorted_delays = sorted(delays[row.event_type])
        ranks = [
            rank
            for rank, delay in enumerate(sorted_delays, 1)
            if delay == row.delay_seconds
        ]
        assert row.events == len(sorted_delays)
        assert (
            min(abs(rank - row.events * row.percent / 100) for rank in ranks)
            <= 0.002 * row.events + 1
        )


def test_sample_includes_all_events_of_sampled_users(spark, folder):
    event_counts = Counter(row["user_id"] for row in read_events(folder, "user_id"))
    sampled_users = analytics.sample_lake_users(spark, folder).collect()
    assert abs(len(sampled_users) - len(event_counts) / 10) <= 1.5 * math.sqrt(
        len(event_counts)
    )
    assert all(row.events == event_counts[row.user_id] for row in sampled_users)


def test_sample_membership_is_independent_of_other_users(spark):
    users = spark.range(0, 20_000, 10).toDF("user_id")
    full_sample = sample_users(users, 0.1)
    subset_sample = sample_users(users.where("user_id < 5000").repartition(3), 0.1)
    assert to_sorted_tuples(subset_sample) == to_sorted_tuples(
        full_sample.where("user_id < 5000")
    )
    assert 150 < full_sample.count() < 250


def test_stitched_identities_match_connected_components(spark, folder):
    pairs = [
        (("user", row["user_id"]), ("device", row["device_id"]))
        for row in read_events(folder)
    ]
    nodes = {node for pair in pairs for node in pair if node[1] is not None}
    expected = []
    for component in find_connected_components(
        nodes, [pair for pair in pairs if set(pair) <= nodes]
    ):
        user_ids = [node_id for node_type, node_id in component if node_type == "user"]
        expected += [
            (
                *node,
                min(user_ids, default=None),
                len(user_ids),
                len(component) - len(user_ids),
            )
            for node in component
        ]
    assert to_sorted_tuples(
        analytics.stitch_identities(spark, folder)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("broadcast_labels", [0, 1_000_000])
def test_connected_components_of_chain_star_and_cycle_graphs(
    spark, monkeypatch, broadcast_labels
):
    monkeypatch.setattr(
        "millrace.operators.components.BROADCAST_LABELS", broadcast_labels
    )
    ids = random.Random(3).sample(range(-1000, 1000), 400)
    chain = ids[:150]
    star = ids[150:350]
    cycle = ids[350:]
    edges = [
        *zip(chain, chain[1:]),
        *[(node, star[0]) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        table(spark, "a long, b long", edges * 2)
    ).rows.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, (chain, star, cycle))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_forecast_covers_every_hour(spark, folder):
    timestamps = [row["timestamp"] for row in read_events(folder, "timestamp")]
    hourly_counts = Counter(
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    )
    forecast_hours = [CUTOFF_TIME + timedelta(hours=hour) for hour in range(168)]
    forecasts = analytics.forecast_event_volume(spark, folder)
    assert to_sorted_tuples(forecasts.drop("forecast")) == to_sorted_tuples(
        [(hour, hourly_counts[hour]) for hour in forecast_hours]
    )
    assert all(0 <= value < math.inf for value in column(forecasts, "forecast"))


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 0.85), ("sf0.1", 0.5)])
def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, sample_data, scale, allowed
):
    lake_df = read_table(spark, str(sample_data / scale), "lake_events")
    history_df = lake_df.where(col("timestamp") < CUTOFF_TIME)
    hourly_mean = history_df.where(
        col("timestamp") >= CUTOFF_TIME - timedelta(35)
    ).count() / (35 * 24)
    forecasts = forecast_week(lake_df, CUTOFF_TIME)
    forecasts_pdf = forecasts.toPandas()
    assert ((forecasts_pdf.actual - forecasts_pdf.forecast) ** 2).sum() <= allowed * (
        (forecasts_pdf.actual - hourly_mean) ** 2
    ).sum()
    assert to_sorted_tuples(
        forecast_week(history_df.repartition(5), CUTOFF_TIME).drop("actual")
    ) == to_sorted_tuples(forecasts.drop("actual"))


def test_propensity_scores_every_user_seen_before_cutoff(spark, folder):
    events = read_events(folder, "user_id", "timestamp")
    past_event_counts = Counter(
        row["user_id"] for row in events if row["timestamp"] < CUTOFF_TIME
    )
    holdout_events = [
        row
        for row in events
        if CUTOFF_TIME <= row["timestamp"] < CUTOFF_TIME + timedelta(7)
    ]
    buyers = {
        row["user_id"] for row in holdout_events if row["event_type"] == "purchase"
    }
    scores = analytics.purchase_propensity(spark, folder)
    assert to_sorted_tuples(scores.drop("score")) == to_sorted_tuples(
        [
            (user_id, count, user_id in buyers)
            for user_id, count in past_event_counts.items()
        ]
    )
    assert all(0 <= score <= 1 for score in column(scores, "score"))


@pytest.mark.parametrize(("scale", "needed"), [("sf0.01", 0.6), ("sf0.1", 0.7)])
def test_propensity_meets_auc_threshold_without_data_leakage(
    spark, sample_data, scale, needed
):
    lake_df = read_table(spark, str(sample_data / scale), "lake_events")
    scores = purchase_propensity(lake_df, CUTOFF_TIME)
    scores_pdf = scores.toPandas()
    num_buyers = scores_pdf.purchased.sum()
    auc = (
        (
            scores_pdf.score.rank()[scores_pdf.purchased].sum()
            - num_buyers * (num_buyers + 1) / 2
        )
        / num_buyers
        / (len(scores_pdf) - num_buyers)
    )
    assert auc >= needed
    history_only_scores = purchase_propensity(
        lake_df.where(col("timestamp") < CUTOFF_TIME).repartition(5), CUTOFF_TIME
    )
    assert to_sorted_tuples(history_only_scores.drop("purchased")) == to_sorted_tuples(
        scores.drop("purchased")
    )


def test_segments_are_compact_with_correct_centroid_distances(spark, folder):
    segments = (
        analytics.segment_users(spark, folder)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    counts = Counter(
        (row["user_id"], row["event_type"]) for row in read_events(folder, "user_id")
    )
    user_ids = sorted(
        {user_id for user_id, event_type in counts if event_type in COMMON_TYPES}
    )
    assert list(segments.index) == user_ids

    counts_pdf = pd.DataFrame(
        [
            [counts[user_id, event_type] for event_type in COMMON_TYPES]
            for user_id in user_ids
        ],
        user_ids,
        dtype=float,
    )
    profiles = counts_pdf.div(counts_pdf.sum(axis=1), axis=0)
    squared_distances = (
        (profiles - profiles.groupby(segments.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert np.allclose(segments.distance**2, squared_distances)
    assert list(segments.events) == list(counts_pdf.sum(axis=1))
    assert (
        squared_distances.sum() <= 0.7 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )


def test_segments_do_not_depend_on_row_order(spark, sample_tables):
    lake_df = read_table(spark, sample_tables, "lake_events")
    first, second = (
        to_sorted_tuples(segment_users(df).drop("distance"))
        for df in (lake_df, lake_df.repartition(7))
    )
    assert first == second


def test_type_classifier_beats_majority_class_baseline(spark, sample_tables):
    predictions = curation.predict_event_type(spark, sample_tables)
    labeled_pdf = predictions.toPandas().dropna(subset="event_type")
    accuracy = (labeled_pdf.event_type == labeled_pdf.predicted_type).mean()
    assert accuracy >= labeled_pdf.event_type.value_counts(normalize=True).max() + 0.2
    shuffled_df = read_table(spark, sample_tables, "raw_lines").repartition(5)
    assert to_sorted_tuples(
        predict_types(shuffled_df, datetime(2024, 1, 31, tzinfo=UTC))
    ) == to_sorted_tuples(predictions)


def test_type_classifier_learns_hundreds_of_classes(spark):
    examples = [event(event_type=f"type {i}", page=f"/{i}") for i in range(200)]
    raw_df = make_raw_lines(spark, *examples * 3).union(
        make_raw_lines(spark, *examples).withColumn("landed_at", lit(timestamp_at(1)))
    )
    assert (
        predict_types(raw_df, timestamp_at(1))
        .where("event_type = predicted_type")
        .count()
        == 200
    )


def test_type_fields_are_excluded_from_features(spark):
    train_lines = [
        event(event_type=label, type=label, page=f"/{label}")
        for label in ["a"] * 30 + ["b"] * 20
    ]
    holdout_lines = [
        event(event_type="b", type="b"),
        event(event_type=None, page="/b"),
        "{}",
        "not json",
    ]
    raw_df = make_raw_lines(spark, *train_lines).union(
        make_raw_lines(spark, *holdout_lines).withColumn(
            "landed_at", lit(timestamp_at(1))
        )
    )
    predictions = predict_types(raw_df, timestamp_at(1))
    assert to_sorted_tuples(predictions.drop("confidence")) == [
        (0, "b", "a"),
        (1, None, "b"),
        (2, None, "a"),
    ]
    assert all(
        0.5 < confidence <= 1 for confidence in column(predictions, "confidence")
    )
    assert set(column(predict_types(raw_df, timestamp_at(0)), "predicted_type")) == {
        None
    }


def test_patterns_cover_every_dead_letter(spark, folder):
    patterns = ingestion.cluster_dead_letters(spark, folder).collect()
    dead_letters = {
        row[:2]: row for row in ingestion.ingest_dead_letters(spark, folder).collect()
    }
    assert sum(row.messages for row in patterns) == len(dead_letters)
    assert len({row[:3] for row in patterns}) == len(patterns)
    for row in patterns:
        assert dead_letters[row.example_batch_id, row.example_position][2:] == (
            row.route,
            row.reason,
            row.example,
        )


def test_failures_with_same_cause_share_pattern(spark):
    # The error messages and malformed payloads are synthetic.
    payloads = [
        f"host {host} gave up after {elapsed_ms} ms"
        for elapsed_ms, host in enumerate(["ab", "cd", "ef", "gh"])
    ]
    payloads += [
        event(1)[:20],
        event(2)[:45],
        '{"ts": 1, "event_type": "a"}',
        '{"event_type": "b", "ts": 2, "x": 0}',
    ]
    patterns = failure_patterns(
        routing.select_dead_letters(routing.route_batches(make_batch(spark, *payloads)))
    )
    assert dict(patterns.select("pattern", "messages").collect()) == {
        "text: host <*> gave up after <*> ms": 4,
        "JSON cut short": 2,
        "object without timestamp, has ts instead": 2,
    }


def test_suggests_mappings_for_legacy_field_names(spark, sample_tables):
    suggestions = curation.suggest_field_mappings(spark, sample_tables).select(
        "raw_field", "catalog_column"
    )
    assert dict(suggestions.collect()) == {
        "ts": "timestamp",
        "type": "event_type",
        "uid": "user_id",
    }


def test_suggests_mapping_from_values_alone(spark):
    lake_df = make_lake_rows(spark, {"user_id": 5_000_000, "device_id": 9_000_000})
    raw_df = make_raw_lines(
        spark, *[event(member=5_000_001 + i, colour="red", width=i) for i in range(5)]
    )
    assert to_sorted_tuples(
        suggest_mappings(raw_df, lake_df).select("raw_field", "catalog_column")
    ) == [("member", "user_id")]
