"""DuckDB SQL equivalents of the lake maintenance queries."""

from millrace.queries.common_sql import (
    RUN_TIMESTAMP,
    FINITE_SUM,
    RAW_EVENTS_CTE,
    date_parts_sql,
    parse_timestamp_sql,
)

YEAR_END_CARTS_AND_PURCHASES = """
SELECT * FROM lake_events
WHERE event_type IN ('cart', 'purchase') AND year * 10000 + month * 100 + day BETWEEN 20231228 AND 20240103"""

NEW_EVENTS = f"""
WITH {RAW_EVENTS_CTE}
SELECT event_id, nullif(event_type, '') AS event_type, timestamp, user_id, value, year, month, day
FROM well_formed ANTI JOIN lake_events USING (event_id) WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, line_id) = 1"""

CORRECTED_LAKE = f"""
WITH {RAW_EVENTS_CTE},
winners AS (
    SELECT *, 'run-0001' AS processing_id FROM well_formed WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT event_id, nullif(event_type, '') AS event_type, timestamp, user_id, value, processing_id, year, month, day
FROM (FROM winners UNION ALL BY NAME FROM lake_events ANTI JOIN winners USING (event_id))"""

DEDUPLICATED_EVENTS = """
SELECT *, count(*) OVER same AS copies FROM lake_events
WINDOW same AS (PARTITION BY event_id, timestamp, user_id, device_id, value, campaign, event_type, year, month, day)
QUALIFY row_number() OVER (same ORDER BY processed_at, processing_id) = 1"""

# File counts are omitted because they depend on how the lake was written.
PARTITION_TOTALS = f"""
SELECT nullif(event_type, '') AS event_type, year, month, day, count(*) AS row_count,
       count(DISTINCT processing_id) AS runs, {FINITE_SUM} AS total_value
FROM lake_events GROUP BY 1, 2, 3, 4"""

BACKFILLED_EVENTS = f"""
SELECT event_id, ts AS timestamp, user_id, NULL::BIGINT AS device_id, value, NULL::VARCHAR AS campaign,
       'run-0001' AS processing_id, {RUN_TIMESTAMP} AS processed_at, nullif(event_type, '') AS event_type, {date_parts_sql("ts")}
FROM events WHERE events.event_type IS NOT NULL AND ts IS NOT NULL"""

EVOLVED_LAKE = f"""
WITH appended AS (
    SELECT event_id, event_type, {parse_timestamp_sql("n.timestamp")} AS timestamp, n.user.id AS user_id, value,
           'run-0001' AS processing_id, device.os AS device_os, props.k AS props_k, props.page AS props_page
    FROM nested_events AS n
)
SELECT event_id, nullif(event_type, '') AS event_type, timestamp, user_id, value, campaign, processing_id,
       device_os, props_k, props_page
FROM (FROM lake_events UNION ALL BY NAME FROM appended WHERE event_type IS NOT NULL AND timestamp IS NOT NULL)"""
