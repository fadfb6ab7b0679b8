"""DuckDB reference queries for the lake reports, using plain window functions and joins."""

from millrace.queries.common_sql import FINITE_SUM
from millrace.schemas import EVENT_SCHEMA

USER_EVENTS_CTE = "user_events AS (FROM lake_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL)"

RUN_AUDIT = """
SELECT processing_id, min(processed_at) AS started_at, count(*) AS row_count,
       count(DISTINCT (event_type, year, month, day)) AS partitions, count(event_id) FILTER (is_later) AS repeated_rows,
       coalesce(bool_and(is_later) FILTER (event_id IS NOT NULL), false) AS is_retry
FROM (SELECT *, processed_at > min(processed_at) OVER (PARTITION BY event_id) AS is_later FROM lake_events)
GROUP BY ALL"""

LATE_ARRIVALS = """
SELECT event_type, days_late, count(*) AS events, max(share) AS complete_share
FROM (SELECT event_type, (processed_at::DATE - timestamp::DATE)::INT AS days_late,
             cume_dist() OVER (PARTITION BY event_type ORDER BY days_late) AS share
      FROM lake_events WHERE timestamp IS NOT NULL)
GROUP BY ALL"""

DELIVERY_GAPS = """
SELECT event_type, lag(timestamp) OVER (PARTITION BY event_type ORDER BY timestamp) AS gap_start, timestamp AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM lake_events WHERE event_type IS NOT NULL AND timestamp IS NOT NULL QUALIFY gap_seconds > 3600"""

COLUMN_PROFILE = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(cell) AS nulls,
       count(DISTINCT cell) AS distinct_values, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT "{name}" AS cell, count(*) OVER (PARTITION BY "{name}") AS n FROM lake_events)"""
    for name in EVENT_SCHEMA.names
)

VOLUME_ANOMALIES = """
WITH calendar AS (
    SELECT event_type,
           unnest(range(TIMESTAMPTZ '2023-12-18 00:00:00+00', TIMESTAMPTZ '2024-01-29 00:00:00+00', INTERVAL 1 HOUR))
               AS hour_start
    FROM (SELECT DISTINCT event_type FROM lake_events WHERE event_type IS NOT NULL)
),
counts AS (SELECT event_type, date_trunc('hour', timestamp) AS hour_start, count(*) AS n FROM lake_events GROUP BY ALL),
centred AS (
    SELECT event_type, hour_start, coalesce(n, 0) AS events,
           median(events) OVER (PARTITION BY event_type, hour(hour_start)) AS usual
    FROM calendar LEFT JOIN counts USING (event_type, hour_start)
)
SELECT *, median(abs(events - usual)) OVER (PARTITION BY event_type, hour(hour_start)) AS spread
FROM centred QUALIFY abs(events - usual) > 5 * greatest(spread, 1)"""

EVENT_ROLLUP = f"""
SELECT (4 - bit_count(grouping(event_type, year, month, day)))::INT AS level, event_type, year, month, day,
       count(*) AS events, count(DISTINCT user_id) AS users, {FINITE_SUM} AS total_value
FROM lake_events GROUP BY ROLLUP (event_type, year, month, day) HAVING count(*) > 0"""

TOP_USERS = f"""
WITH counts AS (
    SELECT event_type, user_id, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS share,
           {FINITE_SUM} AS total_value
    FROM lake_events GROUP BY event_type, user_id
)
SELECT event_type, (row_number() OVER (PARTITION BY event_type ORDER BY events DESC, user_id))::INT AS position,
       user_id, events, share, total_value
FROM counts WHERE user_id IS NOT NULL QUALIFY position <= 10"""

VALUE_PERCENTILES = """
SELECT event_type, count(*) AS value_count, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM lake_events WHERE isfinite(value) GROUP BY ALL"""

ACTIVE_USERS = f"""
WITH {USER_EVENTS_CTE},
days AS (
    SELECT DISTINCT user_id, timestamp::DATE AS seen, min(seen) OVER (PARTITION BY user_id) AS first FROM user_events
)
SELECT seen + age::INT AS event_date, count(*) FILTER (age = 0) AS daily_users, count(DISTINCT user_id) AS weekly_users,
       count(*) FILTER (age = 0 AND seen = first) AS new_users
FROM (SELECT *, unnest(range(7)) AS age FROM days) GROUP BY 1 HAVING daily_users > 0"""

COHORT_RETENTION = f"""
WITH {USER_EVENTS_CTE},
weeks AS (
    SELECT user_id, date_trunc('week', timestamp)::DATE AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM user_events
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT user_id) AS users,
       users / first(users) OVER (PARTITION BY cohort_week ORDER BY weeks_later) AS retention
FROM weeks GROUP BY 1, 2"""

USER_SESSIONS = f"""
WITH {USER_EVENTS_CTE},
marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) + INTERVAL 30 MINUTE AS opens
    FROM user_events
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit FROM marked)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(value) FILTER (event_type = 'purchase' AND isfinite(value)) AS purchase_value
FROM numbered GROUP BY user_id, visit"""

CONVERSION_FUNNEL = f"""
WITH RECURSIVE {USER_EVENTS_CTE},
steps (step, event_type) AS (VALUES (1, 'view'), (2, 'click'), (3, 'cart'), (4, 'purchase')),
reached AS (
    SELECT user_id, 1 AS step, min(timestamp) AS since FROM user_events WHERE event_type = 'view' GROUP BY user_id
    UNION ALL
    SELECT r.user_id, s.step, min(e.timestamp)
    FROM reached AS r JOIN steps AS s ON s.step = r.step + 1
    JOIN user_events AS e ON e.user_id = r.user_id AND e.event_type = s.event_type AND e.timestamp > r.since
    GROUP BY r.user_id, s.step
)
SELECT step, event_type, count(user_id) AS users, users / nullif(lag(users) OVER (ORDER BY step), 0) AS conversion
FROM steps LEFT JOIN reached USING (step) GROUP BY step, event_type"""

CAMPAIGN_ATTRIBUTION = f"""
WITH {USER_EVENTS_CTE},
clicks AS (
    SELECT user_id, timestamp, min(campaign) AS campaign FROM user_events
    WHERE event_type = 'click' AND campaign <> '' GROUP BY ALL
),
purchases AS (SELECT user_id, timestamp, value FROM lake_events WHERE event_type = 'purchase')
SELECT CASE WHEN p.timestamp <= c.timestamp + INTERVAL 168 HOUR THEN c.campaign END AS campaign,
       count(*) AS purchases, count(DISTINCT p.user_id) AS buyers, {FINITE_SUM} AS total_value
FROM purchases AS p ASOF LEFT JOIN clicks AS c ON p.user_id = c.user_id AND p.timestamp >= c.timestamp
GROUP BY 1"""

EVENT_TRANSITIONS = f"""
WITH {USER_EVENTS_CTE},
pairs AS (
    SELECT lag(event_type) OVER in_order AS from_type, event_type AS to_type
    FROM (SELECT DISTINCT user_id, timestamp, event_id, event_type FROM user_events WHERE event_type IS NOT NULL)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY timestamp, event_id NULLS LAST, event_type)
    QUALIFY timestamp <= lag(timestamp) OVER in_order + INTERVAL 30 MINUTE
)
SELECT from_type, to_type, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM pairs GROUP BY from_type, to_type"""
