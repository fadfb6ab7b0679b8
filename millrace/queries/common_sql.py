"""Common table expressions shared by the DuckDB reference queries.

All queries expect a UTC session. DuckDB accepts trailing commas and NaN in JSON, which the jobs reject.
"""

DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
RUN_TIMESTAMP = "TIMESTAMPTZ '2024-02-01 00:00:00+00'"
FINITE_SUM = "sum(value) FILTER (isfinite(value))"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a timestamp, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{ISO_TIMESTAMP_PATTERN}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def parse_bigint_sql(expr: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN TRY_CAST({expr} AS BIGINT) END"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') THEN TRY_CAST({expr} AS DOUBLE) END"


def date_parts_sql(timestamp_expr: str) -> str:
    """Return SQL that extracts the `year`, `month` and `day` columns from a timestamp."""
    return ", ".join(
        f'{part}({timestamp_expr})::INT AS "{part}"'
        for part in ("year", "month", "day")
    )


def parse_json_object_sql(expr: str) -> str:
    """Return SQL that parses a string as a JSON object, or null if it is not one."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({expr} AS JSON) END"


def build_validation_ctes(source_table: str) -> str:
    """Build the `screened` and `well_formed` CTEs for a table whose `doc` column is a JSON object or null."""
    return f"""
given AS (
    SELECT *, doc ->> 'event_type' AS event_type, doc ->> 'timestamp' AS time_text, doc ->> 'event_id' AS id_text,
           doc ->> '$.user.id' AS user_text, doc ->> '$.device.id' AS device_text, doc ->> 'value' AS value_text,
           doc ->> 'campaign' AS campaign
    FROM {source_table}
),
converted AS (
    SELECT *, {parse_timestamp_sql("time_text")} AS timestamp, {parse_bigint_sql("id_text")} AS event_id, {parse_bigint_sql("user_text")} AS user_id,
           {parse_bigint_sql("device_text")} AS device_id, {number("value_text")} AS value
    FROM given
),
screened AS (
    SELECT *, {date_parts_sql("timestamp")},
           (id_text IS NULL) = (event_id IS NULL) AND (user_text IS NULL) = (user_id IS NULL)
               AND (device_text IS NULL) = (device_id IS NULL) AND (value_text IS NULL) = (value IS NULL) AS converts,
           CASE WHEN doc IS NULL THEN 'corrupt'
                WHEN event_type IS NULL OR time_text IS NULL THEN 'missing_field'
                WHEN timestamp IS NULL THEN 'bad_timestamp'
                WHEN NOT converts THEN 'bad_cast' END AS fault
    FROM converted
),
well_formed AS (SELECT * FROM screened WHERE fault IS NULL)"""


RAW_EVENTS_CTE = rf"""
lines AS (SELECT *, {parse_json_object_sql("line")} AS doc FROM raw_lines WHERE regexp_matches(line, '\S')),
{build_validation_ctes("lines")}"""
