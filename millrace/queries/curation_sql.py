"""DuckDB SQL that computes the expected results of the curation queries."""

from millrace.queries.common_sql import (
    RUN_TIMESTAMP,
    RAW_EVENTS_CTE,
    date_parts_sql,
    parse_timestamp_sql,
)

FIELDS_CTE = f"""
{RAW_EVENTS_CTE},
top_level AS (SELECT line_id, landed_at, e.key AS name, e.value, e.type FROM lines, json_each(doc) AS e),
fields AS (
    SELECT line_id, landed_at, NULL::VARCHAR AS parent, name, value, type FROM top_level
    UNION ALL
    SELECT line_id, landed_at, t.name, e.key, e.value, e.type
    FROM top_level AS t, json_each(t.value) AS e WHERE t.type = 'OBJECT'
)"""

CURATED_EVENTS = f"""
WITH {RAW_EVENTS_CTE}
SELECT event_id, timestamp, user_id, device_id, value, campaign, 'run-0001' AS processing_id, {RUN_TIMESTAMP} AS processed_at,
       nullif(event_type, '') AS event_type, year, month, day
FROM well_formed"""

STREAMED_EVENTS = f"SELECT event_id, user_id, value, event_type, timestamp, year, month, day FROM ({CURATED_EVENTS})"

QUARANTINED_LINES = f"""
WITH {RAW_EVENTS_CTE}
SELECT object_key, fault AS reason, event_type, time_text AS timestamp, line, 'run-0001' AS processing_id
FROM screened WHERE fault IS NOT NULL"""

EPOCH_TIME_EVENTS = f"""
WITH {RAW_EVENTS_CTE},
epochs AS (
    SELECT *, try(epoch_ms(time_text::BIGINT)::TIMESTAMPTZ) AS instant
    FROM screened
    WHERE fault = 'bad_timestamp' AND converts AND json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(time_text AS BIGINT) BETWEEN 0 AND 253402300799999
)
SELECT line_id, event_id, user_id, value, nullif(event_type, '') AS event_type, instant AS timestamp,
       {date_parts_sql("instant")}
FROM epochs"""

DAILY_TOTALS = f"""
SELECT event_type, year, month, day, count(*) AS events, sum(value) AS total_value
FROM ({CURATED_EVENTS}) GROUP BY ALL"""

FILE_OUTCOMES = f"""
WITH {RAW_EVENTS_CTE}
SELECT object_key, count(*) AS lines, count(*) FILTER (fault IS NULL) AS accepted,
       count(*) FILTER (fault = 'corrupt') AS corrupt, count(*) FILTER (fault = 'missing_field') AS missing_field,
       count(*) FILTER (fault = 'bad_timestamp') AS bad_timestamp, count(*) FILTER (fault = 'bad_cast') AS bad_cast
FROM screened GROUP BY object_key"""

RAW_SCHEMA = f"""
WITH {FIELDS_CTE}
SELECT parent, name,
       CASE WHEN bool_and(type LIKE '%BIGINT' AND TRY_CAST(value AS BIGINT) IS NOT NULL) FILTER (type <> 'NULL')
                THEN 'bigint'
            WHEN bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FILTER (type <> 'NULL') THEN 'double'
            WHEN bool_and(type = 'BOOLEAN') FILTER (type <> 'NULL') THEN 'boolean'
            WHEN bool_and(type = 'OBJECT') FILTER (type <> 'NULL') THEN 'struct'
            WHEN bool_and(type = 'ARRAY') FILTER (type <> 'NULL') THEN 'array'
            ELSE 'string' END AS inferred_type,
       count(*) AS present, count(*) FILTER (type = 'NULL') AS nulls
FROM fields GROUP BY parent, name"""

SCHEMA_DRIFT = f"""
WITH {FIELDS_CTE},
seen AS (
    SELECT landed_at::DATE AS landed_date, concat_ws('_', parent, name) AS column_name, count(*) AS lines
    FROM fields WHERE type <> 'NULL' AND (parent IS NOT NULL OR type <> 'OBJECT') GROUP BY ALL
)
SELECT *, seen.lines / (SELECT count(doc) FROM lines WHERE landed_at::DATE = landed_date) AS share,
       lower(column_name) IN (SELECT column_name FROM (DESCRIBE lake_events)) AS in_catalog,
       landed_date = min(landed_date) OVER (PARTITION BY column_name) AS is_new
FROM seen"""

RAW_LAKE_RECONCILIATION = f"""
WITH {RAW_EVENTS_CTE},
sides AS (
    SELECT event_id, is_raw, count(*) AS row_count, list_sort(list(DISTINCT (timestamp, user_id, value))) AS contents
    FROM (SELECT event_id, timestamp, user_id, value, true AS is_raw FROM well_formed
          UNION ALL SELECT event_id, timestamp, user_id, value, false FROM lake_events)
    WHERE event_id IS NOT NULL GROUP BY ALL
)
SELECT raw.event_id, raw.row_count AS raw_rows, coalesce(lake.row_count, 0) AS lake_rows,
       CASE WHEN lake_rows = 0 THEN 'missing'
            WHEN raw.contents IS NOT DISTINCT FROM lake.contents THEN 'same' ELSE 'differs' END AS status
FROM sides AS raw LEFT JOIN sides AS lake ON lake.event_id = raw.event_id AND NOT lake.is_raw
WHERE raw.is_raw"""

JSON_LEAVES = f"""
WITH RECURSIVE {RAW_EVENTS_CTE},
nodes AS (
    SELECT line_id, '' AS path, 0 AS depth, doc AS value, 'OBJECT' AS type FROM lines WHERE doc IS NOT NULL
    UNION ALL
    SELECT line_id, n.path || '/' || replace(replace(e.key, '~', '~0'), '/', '~1'), depth + 1, e.value, e.type
    FROM nodes AS n, json_each(n.value) AS e WHERE n.type IN ('OBJECT', 'ARRAY')
)
SELECT line_id, path, depth,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS kind,
       CASE WHEN kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN value::DOUBLE END AS number_value
FROM nodes WHERE depth > 0 AND (type NOT IN ('OBJECT', 'ARRAY') OR value::VARCHAR IN ('{{}}', '[]'))"""

FLATTENED_EVENTS = """
SELECT event_id, event_type, timestamp, value, n.user.id AS user_id, device.id AS device_id, device.os AS device_os,
       device.screen AS device_screen, props.k AS props_k, props.page AS props_page, basket
FROM nested_events AS n"""

CONFORMED_EVENTS = f"""
SELECT event_id, {parse_timestamp_sql("timestamp")} AS timestamp, user_id, device_id, value, NULL::VARCHAR AS campaign,
       NULL::VARCHAR AS processing_id, NULL::TIMESTAMPTZ AS processed_at, event_type,
       NULL::INT AS year, NULL::INT AS month, NULL::INT AS day
FROM ({FLATTENED_EVENTS})"""

INVALID_ROWS = """
SELECT event_id, event_type, timestamp, value, n.user.id AS user_id,
       concat_ws(',', if(event_type IS NULL, 'event_type', NULL), if(timestamp IS NULL, 'timestamp', NULL)) AS missing
FROM nested_events AS n WHERE event_type IS NULL OR timestamp IS NULL"""
