"""The final results of the stream queries, stated in DuckDB's SQL over the whole table at once."""

from millrace.queries.common_sql import parse_json_object_sql, build_validation_ctes

MESSAGES_CTE = f"""
messages AS (SELECT *, try(decode(payload)) AS text, {parse_json_object_sql("text")} AS doc FROM stream_messages),
{build_validation_ctes("messages")},
relayed AS (
    SELECT *, CASE WHEN json_type(doc, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                   THEN (doc -> 'value')::DOUBLE * (doc -> 'value')::DOUBLE END AS square,
           CASE WHEN json_type(doc, 'value_squared') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc -> 'value_squared')::DOUBLE END AS given_square
    FROM messages WHERE doc IS NOT NULL
)"""

# `payload` is equal as JSON; its spelling may differ.
RELAYED_MESSAGES = f"""
WITH {MESSAGES_CTE},
stamped AS (
    SELECT *, '2024-02-01T00:00:00.000000' AS processed_at,
           json_merge_patch(doc, json_object('processed_at', processed_at),
                            if(square IS NULL, json_object(), json_object('value_squared', square))) AS output
    FROM relayed
)
SELECT shard, sequence_no, coalesce(partition_key, 'default') AS partition_key, processed_at,
       coalesce(square, given_square) AS value_squared, len(json_keys(output))::INT AS field_count,
       output::VARCHAR AS payload
FROM stamped"""

DATED_ARCHIVE = f"""
WITH {MESSAGES_CTE}
SELECT strftime(arrived_at, '%Y/%m/%d') AS date_path, strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%f') AS processed_at,
       doc ->> 'event_id' AS event_id, coalesce(square, given_square) AS value_squared
FROM relayed"""

OLDEST_MESSAGES = """
SELECT (row_number() OVER (ORDER BY shard, sequence_no))::INT AS position, shard, sequence_no, partition_key,
       try(decode(payload)) AS payload_text
FROM stream_messages ORDER BY position LIMIT 100"""

SHARD_LOAD = """
WITH per_key AS (
    SELECT shard, date_trunc('hour', arrived_at) AS hour_start, coalesce(partition_key, 'default') AS key,
           count(*) AS n, sum(octet_length(payload)) AS bytes
    FROM stream_messages GROUP BY ALL
)
SELECT shard, hour_start, sum(n)::BIGINT AS messages, sum(bytes)::BIGINT AS payload_bytes,
       sum(n) / sum(sum(n)) OVER (PARTITION BY hour_start) AS share,
       first(key ORDER BY n DESC, key) AS top_key, max(n) AS top_key_messages
FROM per_key GROUP BY shard, hour_start"""

HOT_KEYS = """
SELECT coalesce(partition_key, 'default') AS partition_key, count(*) AS approx_messages,
       (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM stream_messages GROUP BY 1 QUALIFY 100 * approx_messages >= total_messages"""

HOURLY_TOTALS = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', timestamp) AS window_start, event_type, count(*) AS events, sum(value) AS total_value
FROM well_formed GROUP BY ALL"""

SLIDING_FAILURE_RATE = f"""
WITH {MESSAGES_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(15 * back) AS window_start, count(*) AS messages,
       count(*) - count(doc) AS failed, failed / count(*) AS failure_rate, 20 * failed > count(*) AS alarm
FROM (SELECT *, unnest(range(4)) AS back FROM messages) GROUP BY 1"""

KEY_STATE = f"""
WITH {MESSAGES_CTE}
SELECT coalesce(partition_key, 'default') AS partition_key, count(*) AS events, sum(value) AS total_value,
       max(timestamp) AS last_timestamp, last(event_type ORDER BY timestamp, sequence_no, shard) AS last_type,
       last(value ORDER BY timestamp, sequence_no, shard) AS last_value
FROM well_formed GROUP BY 1"""

SENDER_SESSIONS = f"""
WITH {MESSAGES_CTE},
marked AS (
    SELECT partition_key, timestamp,
           timestamp > lag(timestamp) OVER (PARTITION BY partition_key ORDER BY timestamp) + INTERVAL 30 MINUTE AS opens
    FROM well_formed WHERE partition_key IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY partition_key ORDER BY timestamp) AS visit FROM marked
)
SELECT partition_key, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events
FROM numbered GROUP BY partition_key, visit"""

PURCHASES_WITH_CLICKS = f"""
WITH {MESSAGES_CTE}
SELECT shard, sequence_no, partition_key, value,
       count(click_at) OVER half_hour AS recent_clicks, max(click_at) OVER half_hour AS last_click_at
FROM (SELECT *, if(event_type = 'click' AND partition_key IS NOT NULL, arrived_at, NULL) AS click_at FROM well_formed)
WINDOW half_hour AS (PARTITION BY partition_key ORDER BY arrived_at RANGE INTERVAL 30 MINUTE PRECEDING)
QUALIFY event_type = 'purchase'"""

FORWARDED_MESSAGES = """
SELECT shard, sequence_no, partition_key, arrived_at, octet_length(payload)::INT AS payload_bytes
FROM stream_messages
WINDOW copies AS (PARTITION BY partition_key, payload ORDER BY arrived_at, shard, sequence_no)
QUALIFY coalesce(arrived_at > lag(arrived_at) OVER copies + INTERVAL 1 HOUR, true)"""

MESSAGES_WITH_PROFILES = f"""
WITH {MESSAGES_CTE},
profiles AS (
    SELECT user_id, count(*) AS purchases, sum(total) FILTER (isfinite(total)) AS spent, max(date) AS last_purchase
    FROM stored_records GROUP BY user_id
)
SELECT shard, sequence_no, coalesce(partition_key, 'default') AS partition_key, user_id,
       coalesce(purchases, 0) AS purchases, spent AS total_spent, last_purchase
FROM screened LEFT JOIN profiles USING (user_id) WHERE doc IS NOT NULL"""
