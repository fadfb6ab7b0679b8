"""Tests that each deterministic query returns the same rows as its reference SQL in DuckDB."""

import math

import pytest

from millrace.queries import (
    analytics,
    analytics_sql,
    curation,
    curation_sql,
    delivery,
    delivery_sql,
    ingestion,
    ingestion_sql,
    loading,
    loading_sql,
    maintenance,
    maintenance_sql,
    stages,
    stages_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, settings

STATEMENTS = {
    ingestion.ingest_batches: ingestion_sql.MESSAGE_ROUTES,
    ingestion.stream_ingest: ingestion_sql.MESSAGES_PER_ROUTE,
    ingestion.ingest_to_downstream: ingestion_sql.MESSAGE_OUTCOMES,
    ingestion.ingest_dead_letters: ingestion_sql.DEAD_LETTERS,
    ingestion.replay_dead_letters: ingestion_sql.REPLAYED_LETTERS,
    ingestion.ingest_counts: ingestion_sql.COUNTS_PER_BATCH,
    ingestion.ingest_failure_alarms: ingestion_sql.FAILURE_ALARMS,
    ingestion.redelivered_batches: ingestion_sql.REDELIVERED_BATCHES,
    curation.curate_events: curation_sql.CURATED_EVENTS,
    curation.stream_curate: curation_sql.STREAMED_EVENTS,
    curation.curate_quarantine: curation_sql.QUARANTINED_LINES,
    curation.reprocess_quarantine: curation_sql.EPOCH_TIME_EVENTS,
    curation.daily_event_totals: curation_sql.DAILY_TOTALS,
    curation.raw_file_report: curation_sql.FILE_OUTCOMES,
    curation.infer_json_schema: curation_sql.RAW_SCHEMA,
    curation.schema_drift_report: curation_sql.SCHEMA_DRIFT,
    curation.reconcile_raw_lake: curation_sql.RAW_LAKE_RECONCILIATION,
    curation.flatten_deep: curation_sql.JSON_LEAVES,
    curation.flatten_structs: curation_sql.FLATTENED_EVENTS,
    curation.conform_schema: curation_sql.CONFORMED_EVENTS,
    curation.invalid_rows: curation_sql.INVALID_ROWS,
    delivery.publish_by_type: delivery_sql.PUBLISHED_RECORDS,
    delivery.publish_failures: delivery_sql.PUBLISH_FAILURES,
    delivery.publish_keyed: delivery_sql.LAKE_MESSAGES,
    delivery.curate_and_publish: delivery_sql.CURATED_MESSAGES,
    delivery.stream_deliver: delivery_sql.STREAMED_MESSAGES,
    streams.rebuild_dated_archive: streams_sql.DATED_ARCHIVE,
    streams.take_oldest: streams_sql.OLDEST_MESSAGES,
    streams.shard_load: streams_sql.SHARD_LOAD,
    streams.approx_hot_keys: streams_sql.HOT_KEYS,
    streams.stream_window_totals: streams_sql.HOURLY_TOTALS,
    streams.stream_failure_rate: streams_sql.SLIDING_FAILURE_RATE,
    streams.stream_key_state: streams_sql.KEY_STATE,
    streams.stream_sessions: streams_sql.SENDER_SESSIONS,
    streams.stream_click_to_purchase: streams_sql.PURCHASES_WITH_CLICKS,
    streams.stream_dedup: streams_sql.FORWARDED_MESSAGES,
    streams.stream_enrich_profiles: streams_sql.MESSAGES_WITH_PROFILES,
    loading.load_any_csv: loading_sql.CELLS_WITH_INFERRED_TYPES,
    loading.load_csv: loading_sql.LOADED_RECORDS,
    loading.stream_load_csv: loading_sql.LOADED_RECORDS_WITH_SOURCE,
    loading.csv_to_parquet: loading_sql.PARQUET_COPIES,
    loading.load_manifest: loading_sql.COMPLETION_NOTICES,
    loading.infer_csv_types: loading_sql.COLUMN_TYPES,
    loading.csv_quality_report: loading_sql.FILE_QUALITY,
    loading.csv_monthly_totals: loading_sql.MONTHLY_TOTALS,
    loading.upsert_by_key: loading_sql.RECORDS_AFTER_PUTS,
    loading.stream_upsert: loading_sql.RECORDS_AFTER_PUTS,
    loading.upsert_change_feed: loading_sql.CHANGE_FEED,
    loading.key_history: loading_sql.RECORD_VERSIONS,
    maintenance.scan_lake: maintenance_sql.YEAR_END_CARTS_AND_PURCHASES,
    maintenance.append_new_events: maintenance_sql.NEW_EVENTS,
    maintenance.merge_corrections: maintenance_sql.CORRECTED_LAKE,
    maintenance.dedup_lake: maintenance_sql.DEDUPLICATED_EVENTS,
    maintenance.backfill_from_table: maintenance_sql.BACKFILLED_EVENTS,
    maintenance.evolve_catalog: maintenance_sql.EVOLVED_LAKE,
    analytics.run_audit: analytics_sql.RUN_AUDIT,
    analytics.late_arrival_report: analytics_sql.LATE_ARRIVALS,
    analytics.delivery_gaps: analytics_sql.DELIVERY_GAPS,
    analytics.lake_column_profile: analytics_sql.COLUMN_PROFILE,
    analytics.volume_anomalies: analytics_sql.VOLUME_ANOMALIES,
    analytics.event_rollup: analytics_sql.EVENT_ROLLUP,
    analytics.top_users: analytics_sql.TOP_USERS,
    analytics.value_percentiles: analytics_sql.VALUE_PERCENTILES,
    analytics.active_users: analytics_sql.ACTIVE_USERS,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.user_sessions: analytics_sql.USER_SESSIONS,
    analytics.conversion_funnel: analytics_sql.CONVERSION_FUNNEL,
    analytics.campaign_attribution: analytics_sql.CAMPAIGN_ATTRIBUTION,
    analytics.event_transitions: analytics_sql.EVENT_TRANSITIONS,
    stages.unnest_batches: stages_sql.UNNESTED_MESSAGES,
    stages.decode_payloads: stages_sql.DECODED_MESSAGES,
    stages.require_keys: stages_sql.REQUIRED_FIELD_CHECKS,
    stages.route_messages: stages_sql.ROUTED_MESSAGES,
    stages.write_raw_zone: stages_sql.RAW_ZONE_LINES,
    stages.scan_new_files: stages_sql.ARRIVED_LINES,
    stages.stamp_run: stages_sql.EVENTS_WITH_AUDIT_COLUMNS,
    stages.date_parts: stages_sql.EVENTS_WITH_DATE_PARTS,
    stages.require_not_null: stages_sql.COMPLETE_EVENTS,
    stages.write_lake: stages_sql.PARTITIONED_EVENTS,
    stages.enriched_count: stages_sql.RECORDS_PER_ARRAY,
    stages.mark_enriched: stages_sql.RECORDS_WITH_ENRICHED_FLAG,
    stages.default_key: stages_sql.RECORDS_PER_KEY,
    stages.scan_stream: stages_sql.MESSAGE_TEXTS,
    stages.parse_payloads: stages_sql.PAYLOAD_KINDS,
    stages.square_value: stages_sql.SQUARED_VALUES,
    stages.stamp_iso_time: stages_sql.ARRIVAL_TIMESTAMPS,
    stages.date_path: stages_sql.MESSAGES_PER_DATE,
    stages.normalize_names: stages_sql.HEADER_VARIANTS,
    stages.scan_csv: stages_sql.TEXT_ROWS,
    stages.fill_numeric: stages_sql.FILLED_NUMBERS,
    stages.fill_strings: stages_sql.FILLED_TEXT,
    stages.coerce_date: stages_sql.PARSED_DATES,
    stages.line_total: stages_sql.LINE_TOTALS,
    stages.distinct_rows: stages_sql.DEDUPLICATED_ROWS,
    stages.sibling_path: stages_sql.PARQUET_COPY_KEYS,
}


@pytest.fixture(params=["sample_tables", "awkward", "empty_tables"])
def folder(request, spark):
    # Read the edge-case tables in a time zone with a half-hour offset and DST, which must not affect results.
    time_zone = "America/St_Johns" if request.param == "awkward" else "UTC"
    with settings(spark, {"spark.sql.session.timeZone": time_zone}):
        yield request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), STATEMENTS[query], folder)


def test_enriched_files_preserve_other_fields(spark, folder):
    assert_matches_sql(
        delivery.enrich_files(spark, folder),
        delivery_sql.ENRICHED_RECORDS,
        folder,
        "record",
    )


def test_delivered_records_preserve_other_fields(spark, folder):
    assert_matches_sql(
        delivery.deliver_array_files(spark, folder),
        delivery_sql.DELIVERED_RECORDS,
        folder,
        "record",
    )


def test_scan_json_array_returns_one_row_per_element(spark, folder):
    assert_matches_sql(
        stages.scan_json_array(spark, folder),
        stages_sql.ARRAY_ELEMENTS,
        folder,
        "record",
    )


def test_relayed_messages_preserve_other_fields(spark, folder):
    assert_matches_sql(
        streams.stream_relay(spark, folder),
        streams_sql.RELAYED_MESSAGES,
        folder,
        "payload",
    )


def test_export_writes_all_rows_within_per_file_record_limit(spark, folder):
    totals = delivery.export_json_arrays(spark, folder)
    assert_matches_sql(
        totals.drop("files", "largest_file"), delivery_sql.EXPORTED_TOTALS, folder
    )
    assert all(
        row.records <= row.files * row.largest_file and row.largest_file <= 5000
        for row in totals.collect()
    )


def test_compaction_preserves_rows_and_limits_file_count(spark, folder):
    partitions = maintenance.compact_lake(spark, folder)
    assert_matches_sql(
        partitions.drop("files_before", "files_after"),
        maintenance_sql.PARTITION_TOTALS,
        folder,
    )
    for row in partitions.collect():
        assert (
            1
            <= row.files_after
            <= min(row.files_before, math.ceil(row.row_count / 100_000))
        )
