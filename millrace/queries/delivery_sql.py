"""DuckDB SQL that computes the expected results of the delivery queries."""

from millrace.queries.common_sql import FINITE_SUM, RAW_EVENTS_CTE

REQUESTED_RECORDS_CTE = """
elements AS (SELECT request_id, unnest(records) AS record FROM publish_requests),
requested AS (
    SELECT *, CASE WHEN record.event_type = '' THEN 'empty_key'
                   WHEN strlen(to_json(record)) > 32768 THEN 'too_large' ELSE 'published' END AS outcome
    FROM elements WHERE record IS NOT NULL
)"""

# `record` matches as parsed JSON; its serialized text may differ.
ENRICHED_RECORDS = """
WITH files AS (SELECT object_key, TRY_CAST(body AS JSON) AS doc FROM array_files),
elements AS (
    SELECT object_key, e.key::INT AS position, json_merge_patch(e.value, '{"enriched": true}') AS record
    FROM files, json_each(doc) AS e WHERE json_type(doc) = 'ARRAY'
    QUALIFY bool_and(e.type = 'OBJECT') OVER (PARTITION BY object_key)
)
SELECT object_key, position,
       CASE WHEN json_type(record, 'event_id') LIKE '%BIGINT' THEN TRY_CAST(record ->> 'event_id' AS BIGINT) END
           AS event_id,
       true AS enriched, len(json_keys(record))::INT AS field_count, record::VARCHAR AS record
FROM elements"""

# File counts are omitted because the distribution of records across files is unspecified.
EXPORTED_TOTALS = f"""
SELECT event_type, count(*) AS records, {FINITE_SUM} AS total_value, max(timestamp) AS last_timestamp
FROM lake_events GROUP BY ALL"""

PUBLISHED_RECORDS = f"""
WITH {REQUESTED_RECORDS_CTE}
SELECT coalesce(record.event_type, 'default') AS partition_key, record.* FROM requested WHERE outcome = 'published'"""

PUBLISH_FAILURES = f"""
WITH {REQUESTED_RECORDS_CTE}
SELECT request_id, count(*) FILTER (outcome = 'published') AS published,
       count(*) FILTER (outcome = 'empty_key') AS empty_key, count(*) FILTER (outcome = 'too_large') AS too_large,
       empty_key + too_large AS failed_record_count
FROM publish_requests LEFT JOIN requested USING (request_id) GROUP BY request_id"""

LAKE_MESSAGES = """
SELECT coalesce(user_id::VARCHAR, 'default') AS partition_key, 12 AS field_count,
       event_id, event_type, timestamp, value, campaign
FROM lake_events"""

CURATED_MESSAGES = f"""
WITH {RAW_EVENTS_CTE}
SELECT event_type AS partition_key, event_id, timestamp, user_id, device_id, value, campaign,
       'run-0001' AS processing_id, true AS enriched
FROM well_formed WHERE event_type <> ''"""

STREAMED_MESSAGES = f"SELECT * EXCLUDE (processing_id) FROM ({CURATED_MESSAGES})"

# `record` matches as parsed JSON; its serialized text may differ.
DELIVERED_RECORDS = f"""
SELECT 'enriched/' || file_id || '.json' AS target_key, position,
       coalesce(record ->> 'event_type', 'default') AS partition_key, event_id, enriched, field_count, record
FROM ({ENRICHED_RECORDS}) JOIN array_files USING (object_key) WHERE partition_key <> ''"""
