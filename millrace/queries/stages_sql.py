"""The data between the steps of the jobs, stated in DuckDB's SQL."""

from millrace.queries.common_sql import (
    RUN_TIMESTAMP,
    date_parts_sql,
    parse_timestamp_sql,
)
from millrace.queries.delivery_sql import REQUESTED_RECORDS_CTE
from millrace.queries.ingestion_sql import ROUTED_CTE
from millrace.queries.loading_sql import CELLS_CTE, CLEANED_CTE, PARQUET_KEY
from millrace.queries.streams_sql import MESSAGES_CTE
from millrace.schemas import PURCHASE_SCHEMA

ROW_POSITION_COLUMNS = "file_id, (row_no - 1)::INT AS row_in_file"

UNNESTED_MESSAGES = (
    f"WITH {ROUTED_CTE} SELECT batch_id, received_at, position, data FROM decoded"
)

DECODED_MESSAGES = f"WITH {ROUTED_CTE} SELECT batch_id, position, octet_length(bytes)::INT AS bytes, text FROM decoded"

REQUIRED_FIELD_CHECKS = f"""
WITH {ROUTED_CTE} SELECT batch_id, position, route = 'raw' AS has_required_names FROM routed WHERE doc IS NOT NULL"""

ROUTED_MESSAGES = f"""
WITH {ROUTED_CTE} SELECT batch_id, position, route, reason, raw_type, coalesce(text, data) AS payload FROM routed"""

RAW_ZONE_LINES = rf"""
WITH {ROUTED_CTE} SELECT regexp_replace(text, '[\r\n]', ' ', 'g') AS line, raw_type FROM routed WHERE route = 'raw'"""

ARRIVED_LINES = "SELECT coalesce(line, '') AS line FROM raw_lines"

EVENTS_WITH_AUDIT_COLUMNS = f"SELECT *, 'run-0001' AS processing_id, {RUN_TIMESTAMP} AS processed_at FROM nested_events"

EVENTS_WITH_DATE_PARTS = f"SELECT event_id, timestamp, {date_parts_sql(parse_timestamp_sql('timestamp'))} FROM nested_events"

COMPLETE_EVENTS = (
    "SELECT * FROM nested_events WHERE event_type IS NOT NULL AND timestamp IS NOT NULL"
)

PARTITIONED_EVENTS = (
    "SELECT * REPLACE (nullif(event_type, '') AS event_type) FROM lake_events"
)

# `record` is equal as JSON; its spelling may differ.
ARRAY_ELEMENTS = """
SELECT object_key, e.key::INT AS position, coalesce(e.value::VARCHAR, 'null') AS record
FROM (SELECT object_key, TRY_CAST(body AS JSON) AS doc FROM array_files), json_each(doc) AS e
WHERE json_type(doc) = 'ARRAY'
"""

RECORDS_PER_ARRAY = """
SELECT object_key,
       CASE WHEN NOT regexp_matches(coalesce(body, ''), '^[[:space:]]*[[]') THEN 'not_array'
            WHEN doc IS NULL THEN 'json'
            WHEN NOT list_has_all(['OBJECT'], json_type(doc, '$[*]')) THEN 'not_object' END AS reason,
       CASE WHEN reason IS NULL THEN json_array_length(doc)::INT END AS records
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM array_files)"""

RECORDS_WITH_ENRICHED_FLAG = f"WITH {REQUESTED_RECORDS_CTE} SELECT * REPLACE (true AS enriched) FROM (SELECT record.* FROM requested)"

RECORDS_PER_KEY = f"""
WITH {REQUESTED_RECORDS_CTE} SELECT coalesce(record.event_type, 'default') AS key, count(*) AS records FROM requested GROUP BY 1"""

MESSAGE_TEXTS = (
    f"WITH {MESSAGES_CTE} SELECT shard, sequence_no, partition_key, text FROM messages"
)

PAYLOAD_KINDS = f"""
WITH {MESSAGES_CTE},
typed AS (SELECT *, json_type(TRY_CAST(text AS JSON)) AS type FROM messages)
SELECT shard, sequence_no,
       CASE WHEN type LIKE '%BIGINT' AND TRY_CAST(text AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN type IN ('UBIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(type) END AS kind,
       doc ->> 'event_type' AS event_type
FROM typed"""

SQUARED_VALUES = f"""
WITH {MESSAGES_CTE}
SELECT shard, sequence_no, square AS value_squared FROM stream_messages LEFT JOIN relayed USING (shard, sequence_no)"""

ARRIVAL_TIMESTAMPS = """
SELECT shard, sequence_no, strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%f') AS processed_at FROM stream_messages"""

MESSAGES_PER_DATE = """
SELECT strftime(arrived_at, '%Y/%m/%d') AS date_path, count(*) AS messages FROM stream_messages GROUP BY 1"""

HEADER_VARIANTS = f"WITH {CELLS_CTE} SELECT header, name AS column_name, count(*) AS files FROM headers GROUP BY ALL"

TEXT_ROWS = f"""
WITH {CLEANED_CTE}
SELECT {ROW_POSITION_COLUMNS}, {", ".join(f"max(as_text) FILTER (name = '{name}') AS {name}" for name in PURCHASE_SCHEMA.names)}
FROM filled GROUP BY file_id, row_no"""

FILLED_NUMBERS = f"WITH {CLEANED_CTE} SELECT {ROW_POSITION_COLUMNS}, event_id, user_id, quantity, price FROM cleaned"

FILLED_TEXT = (
    f"WITH {CLEANED_CTE} SELECT {ROW_POSITION_COLUMNS}, note, promo__code FROM cleaned"
)

PARSED_DATES = f"WITH {CLEANED_CTE} SELECT {ROW_POSITION_COLUMNS}, date, {date_parts_sql('date')} FROM cleaned"

LINE_TOTALS = f"""
WITH {CLEANED_CTE} SELECT {ROW_POSITION_COLUMNS}, quantity, price, quantity * price AS total, {RUN_TIMESTAMP} AS processed_at FROM cleaned"""

DEDUPLICATED_ROWS = f"WITH {CLEANED_CTE} SELECT {ROW_POSITION_COLUMNS}, {', '.join(PURCHASE_SCHEMA.names)} FROM kept"

PARQUET_COPY_KEYS = f"SELECT object_key, {PARQUET_KEY} FROM csv_files"
