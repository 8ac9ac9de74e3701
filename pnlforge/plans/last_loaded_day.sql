-- Latest stored day per seller of a report last run on the first day of the
-- previous month, and its lag behind the day after the last landed day.
WITH s AS (SELECT tenant, max(load_day) AS last_day FROM {{stored_days_previous_month}} GROUP BY tenant)
SELECT tenant, last_day,
       CAST(date_diff('day', last_day, (SELECT CAST(max(load_day) + 1 AS DATE) FROM fetch_log)) - 1 AS INTEGER)
           AS days_behind
FROM s
