"""DuckDB SQL that computes the expected results of the ingestion queries."""

from millrace.queries.common_sql import build_validation_ctes

ROUTED_CTE = """
messages AS (
    SELECT batch_id, received_at, (generate_subscripts(records, 1) - 1)::INT AS position, unnest(records) AS message
    FROM pushed_batches
),
decoded AS (
    SELECT *, message.kinesis.data AS data, try(from_base64(data)) AS bytes, try(decode(bytes)) AS text,
           TRY_CAST(text AS JSON) AS doc
    FROM messages
),
routed AS (
    SELECT *,
           CASE WHEN bytes IS NULL THEN 'base64'
                WHEN text IS NULL THEN 'utf8'
                WHEN doc IS NULL THEN 'json'
                WHEN json_type(doc) NOT IN ('OBJECT', 'ARRAY', 'VARCHAR') THEN 'not_object'
                WHEN NOT list_has_all(json_keys(doc), ['event_type', 'timestamp']) THEN 'schema' END AS reason,
           CASE WHEN reason IS NULL THEN 'raw' WHEN reason = 'schema' THEN 'invalid' ELSE 'error' END AS route,
           CASE WHEN reason IS NULL THEN coalesce(doc ->> 'event_type', 'unknown') END AS raw_type
    FROM decoded
)"""

MESSAGE_ROUTES = (
    f"WITH {ROUTED_CTE} SELECT batch_id, position, route, reason, raw_type FROM routed"
)

MESSAGES_PER_ROUTE = f"WITH {ROUTED_CTE} SELECT route, reason, raw_type, count(*) AS messages FROM routed GROUP BY ALL"

MESSAGE_OUTCOMES = f"""
WITH {ROUTED_CTE}, {build_validation_ctes("routed")},
outcomes AS (
    SELECT *, CASE WHEN route <> 'raw' THEN 'dead_letter'
                   WHEN fault IS NOT NULL THEN 'quarantine'
                   WHEN event_type = '' THEN 'publish_rejected'
                   ELSE 'published' END AS outcome
    FROM screened
)
SELECT outcome, CASE WHEN outcome = 'published' THEN event_type END AS partition_key, count(*) AS messages,
       sum(value) FILTER (outcome = 'published') AS total_value
FROM outcomes GROUP BY ALL"""

DEAD_LETTERS = f"""
WITH {ROUTED_CTE}
SELECT batch_id, position, route, reason, coalesce(text, data) AS payload FROM routed WHERE route <> 'raw'"""

REPLAYED_LETTERS = f"""
WITH {ROUTED_CTE},
renamed AS (
    SELECT *, list_filter(['event_type', 'type', 'Event_Type'], lambda name: name IN json_keys(doc))[1] AS type_name,
           list_filter(['timestamp', 'ts'], lambda name: name IN json_keys(doc))[1] AS time_name
    FROM routed WHERE reason = 'schema' AND json_type(doc) = 'OBJECT'
)
SELECT batch_id, position, type_name IS NOT NULL AND time_name IS NOT NULL AS recovered,
       doc ->> type_name AS event_type, doc ->> time_name AS timestamp
FROM renamed"""

COUNTS_PER_BATCH = f"""
WITH {ROUTED_CTE}
SELECT batch_id, count(*) FILTER (route = 'raw') AS processed, count(*) FILTER (route <> 'raw') AS failed
FROM pushed_batches LEFT JOIN routed USING (batch_id) GROUP BY ALL"""

FAILURE_ALARMS = f"""
WITH {ROUTED_CTE},
hours AS (
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) FILTER (route = 'raw') AS processed,
           count(*) FILTER (route <> 'raw') AS failed, failed / count(*) AS failure_rate
    FROM routed GROUP BY 1
),
high AS (SELECT hour_start FROM hours WHERE 100 * failed > 15 * (processed + failed))
SELECT *, hour_start IN (FROM high) AND hour_start - INTERVAL 1 HOUR IN (FROM high) AS alarm FROM hours"""

REDELIVERED_BATCHES = """
SELECT batch_id, first(batch_id) OVER alike AS first_batch_id, len(records)::INT AS messages,
       (epoch_us(received_at) - epoch_us(first(received_at) OVER alike)) / 1e6 AS delay_seconds
FROM pushed_batches WHERE len(records) > 0
WINDOW alike AS (PARTITION BY records ORDER BY received_at, batch_id)
QUALIFY batch_id <> first_batch_id"""
