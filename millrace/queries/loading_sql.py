"""DuckDB SQL that computes the expected results of the loading queries."""

from millrace.functions.csv_text import MISSING_MARKERS
from millrace.queries.common_sql import (
    RUN_TIMESTAMP,
    DECIMAL_PATTERN,
    date_parts_sql,
    parse_timestamp_sql,
    parse_bigint_sql,
    number,
)

# A newline or comma is a delimiter only outside quoted fields, i.e. after an even number of quotes.
CELLS_CTE = rf"""
physical_lines AS (
    SELECT file_id, generate_subscripts(parts, 1) AS n, unnest(parts) AS part
    FROM (SELECT file_id, string_split(body, chr(10)) AS parts FROM csv_files)
),
numbered_lines AS (
    SELECT *, count(*) FILTER (quotes_before % 2 = 0) OVER (PARTITION BY file_id ORDER BY n) AS record_no
    FROM (SELECT *, sum(quotes) OVER (PARTITION BY file_id ORDER BY n) - quotes AS quotes_before
          FROM (SELECT *, len(string_split(part, '"')) - 1 AS quotes FROM physical_lines))
),
records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY record_no) - 1 AS row_no, record
    FROM (SELECT file_id, record_no, regexp_replace(string_agg(part, chr(10) ORDER BY n), '\r$', '') AS record
          FROM numbered_lines GROUP BY ALL)
    WHERE record <> ''
),
pieces AS (
    SELECT file_id, row_no, generate_subscripts(parts, 1) AS n, unnest(parts) AS part
    FROM (SELECT *, string_split(record, ',') AS parts FROM records)
),
numbered_pieces AS (
    SELECT *, count(*) FILTER (quotes_before % 2 = 0) OVER (PARTITION BY file_id, row_no ORDER BY n) - 1 AS position
    FROM (SELECT *, sum(quotes) OVER (PARTITION BY file_id, row_no ORDER BY n) - quotes AS quotes_before
          FROM (SELECT *, len(string_split(part, '"')) - 1 AS quotes FROM pieces))
),
texts AS (
    SELECT file_id, row_no, position, if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS text
    FROM (SELECT file_id, row_no, position, string_agg(part, ',' ORDER BY n) AS raw FROM numbered_pieces GROUP BY ALL)
),
headers AS (
    SELECT file_id, position, text AS header, replace(lower(trim(text)), ' ', '_') AS name FROM texts WHERE row_no = 0
),
cells AS (
    SELECT file_id, row_no, position, name, text, coalesce(text, '') IN {MISSING_MARKERS} AS is_missing
    FROM records JOIN headers USING (file_id) LEFT JOIN texts USING (file_id, row_no, position) WHERE row_no > 0
)"""

CLEANED_CTE = f"""
{CELLS_CTE},
filled AS (
    SELECT *, if(is_missing, 0, {parse_bigint_sql("text")}) AS as_integer, if(is_missing, 0, {number("text")}) AS as_number,
           if(is_missing, '', text) AS as_text, {parse_timestamp_sql("text")} AS as_time
    FROM cells
),
cleaned AS (
    SELECT file_id, row_no,
           max(as_integer) FILTER (name = 'event_id') AS event_id, max(as_integer) FILTER (name = 'user_id') AS user_id,
           max(as_time) FILTER (name = 'date') AS date, max(as_integer) FILTER (name = 'quantity') AS quantity,
           max(as_number) FILTER (name = 'price') AS price, max(as_text) FILTER (name = 'note') AS note,
           max(as_text) FILTER (name = 'promo__code') AS promo__code
    FROM filled GROUP BY ALL
),
kept AS (
    SELECT * EXCLUDE (body), {date_parts_sql("date")}, quantity * price AS total, {RUN_TIMESTAMP} AS processed_at
    FROM (SELECT * EXCLUDE (row_no), min(row_no) AS row_no FROM cleaned GROUP BY ALL) JOIN csv_files USING (file_id)
),
winners AS (
    SELECT * FROM kept WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY uploaded_at DESC, file_id DESC, row_no DESC) = 1
)"""

RECORD_COLUMNS = "event_id, user_id, date, quantity, price, note, promo__code, year, month, day, total, processed_at"
PARQUET_KEY = (
    r"regexp_replace(object_key, '\.[^./]*$', '') || '.parquet' AS parquet_key"
)

LATEST_PUTS_CTE = """
newest AS (
    SELECT *, count(DISTINCT put_seq) OVER (PARTITION BY event_id) AS puts FROM record_puts WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY put_seq DESC) = 1
)"""

LOADED_RECORDS = f"""
WITH {CLEANED_CTE}
SELECT {RECORD_COLUMNS} FROM winners
UNION ALL SELECT {RECORD_COLUMNS} FROM stored_records ANTI JOIN winners USING (event_id)"""

LOADED_RECORDS_WITH_SOURCE = f"""
WITH {CLEANED_CTE}
SELECT event_id, user_id, quantity, price, note, total, object_key AS source_key FROM winners
UNION ALL
SELECT event_id, user_id, quantity, price, note, total, NULL FROM stored_records ANTI JOIN winners USING (event_id)"""

PARQUET_COPIES = (
    f"WITH {CLEANED_CTE} SELECT object_key, {PARQUET_KEY}, {RECORD_COLUMNS} FROM kept"
)

COMPLETION_NOTICES = f"""
WITH {CELLS_CTE}
SELECT object_key, {PARQUET_KEY}, 'File ' || object_key || ' processed' AS subject,
       'CSV file ' || object_key || ' processed and stored as ' || parquet_key || '.' AS message,
       (SELECT count(*) FROM records WHERE records.file_id = csv_files.file_id AND row_no > 0) AS rows_read
FROM csv_files"""

COLUMN_TYPES = f"""
WITH {CELLS_CTE}
SELECT file_id, position::INT AS position, header, name AS column_name,
       CASE WHEN count(*) FILTER (NOT is_missing) = 0 THEN 'double'
            WHEN bool_and(is_missing OR {parse_bigint_sql("text")} IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_missing OR regexp_full_match(text, '{DECIMAL_PATTERN}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (is_missing) AS missing, count(*) FILTER (NOT is_missing) AS filled
FROM headers LEFT JOIN cells USING (file_id, position, name) GROUP BY 1, 2, 3, 4"""

FILE_QUALITY = f"""
WITH {CLEANED_CTE},
distinct_rows AS (SELECT file_id, count(*) AS n FROM kept GROUP BY ALL)
SELECT file_id, count(DISTINCT row_no) AS rows_read, count(*) FILTER (is_missing) AS missing_cells,
       count(*) FILTER (name IN ('event_id', 'user_id', 'quantity') AND as_integer IS NULL
                        OR name = 'price' AND as_number IS NULL) AS junk_numbers,
       count(*) FILTER (name = 'date' AND NOT is_missing AND as_time IS NULL) AS bad_dates,
       coalesce(max(n), 0) AS rows_kept
FROM csv_files LEFT JOIN filled USING (file_id) LEFT JOIN distinct_rows USING (file_id) GROUP BY file_id"""

MONTHLY_TOTALS = f"""
WITH {CLEANED_CTE}
SELECT year, month, count(*) AS row_count, sum(quantity)::BIGINT AS quantity, sum(total) AS total
FROM kept GROUP BY ALL"""

RECORDS_AFTER_PUTS = f"""
WITH {LATEST_PUTS_CTE}
SELECT event_id, user_id, quantity, price, note, put_seq FROM newest
UNION ALL SELECT event_id, user_id, quantity, price, note, NULL FROM stored_records ANTI JOIN newest USING (event_id)"""

CHANGE_FEED = f"""
WITH {LATEST_PUTS_CTE}
SELECT n.event_id,
       CASE WHEN o.event_id IS NULL THEN 'insert'
            WHEN (o.user_id, o.quantity, o.price, o.note) IS NOT DISTINCT FROM (n.user_id, n.quantity, n.price, n.note)
                THEN 'unchanged'
            ELSE 'update' END AS change,
       puts, o.user_id AS old_user_id, n.user_id AS new_user_id, o.quantity AS old_quantity,
       n.quantity AS new_quantity, o.price AS old_price, n.price AS new_price, o.note AS old_note, n.note AS new_note
FROM newest AS n LEFT JOIN stored_records AS o ON o.event_id = n.event_id"""

RECORD_VERSIONS = """
WITH entries AS (
    SELECT event_id, NULL AS put_seq, user_id, quantity, price, note, processed_at AS valid_from FROM stored_records
    UNION
    SELECT event_id, put_seq, user_id, quantity, price, note, put_at FROM record_puts WHERE event_id IS NOT NULL
),
changes AS (
    SELECT * FROM entries
    QUALIFY (user_id, quantity, price, note) IS DISTINCT FROM
            lag((user_id, quantity, price, note)) OVER (PARTITION BY event_id ORDER BY put_seq NULLS FIRST)
)
SELECT event_id, row_number() OVER in_order AS version, user_id, quantity, price, note, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY event_id ORDER BY put_seq NULLS FIRST)"""

CELLS_WITH_INFERRED_TYPES = f"""
WITH {CELLS_CTE},
typed AS (
    SELECT file_id, row_no, name, if(name = 'date', 'timestamp', inferred_type) AS kind,
           CASE WHEN NOT is_missing THEN text WHEN inferred_type = 'string' THEN '' ELSE '0' END AS text
    FROM cells JOIN ({COLUMN_TYPES}) USING (file_id, position)
),
dates AS (SELECT file_id, row_no, {parse_timestamp_sql("text")} AS date FROM typed WHERE name = 'date'),
added(file_id, row_no, name, kind, text) AS (
    SELECT file_id, row_no, unnest(['year', 'month', 'day']), 'int', unnest([year(date), month(date), day(date)])::TEXT
    FROM dates
    UNION ALL
    SELECT file_id, row_no, 'total', 'double', ({number("q.text")} * {number("p.text")})::TEXT
    FROM typed AS q JOIN typed AS p USING (file_id, row_no) WHERE q.name = 'quantity' AND p.name = 'price'
    UNION ALL
    SELECT DISTINCT file_id, row_no, 'processed_at', 'timestamp', '2024-02-01' FROM typed
),
valued AS MATERIALIZED (
    SELECT file_id, row_no, name AS column_name, kind AS column_type,
           CASE WHEN kind LIKE '%int' THEN {parse_bigint_sql("text")} END AS integer_value,
           CASE WHEN kind = 'double' THEN {number("text")} + 0 END AS double_value,
           CASE WHEN kind = 'string' THEN text END AS text_value,
           CASE WHEN kind = 'timestamp' THEN {parse_timestamp_sql("text")} END AS time_value
    FROM (FROM added UNION ALL FROM typed ANTI JOIN added USING (file_id, name))
),
contents AS (
    SELECT file_id, row_no, list((integer_value, double_value, text_value, time_value) ORDER BY column_name) AS content
    FROM valued GROUP BY ALL
),
firsts AS (
    SELECT file_id, min(row_no) AS row_no, row_number() OVER (PARTITION BY file_id ORDER BY min(row_no)) - 1 AS position
    FROM contents GROUP BY file_id, content
)
SELECT * EXCLUDE (row_no) FROM firsts JOIN valued USING (file_id, row_no)"""
