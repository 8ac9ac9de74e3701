-- Days each rated seller still needs as of the day after the last landed day, given
-- a report last run on the first day of the previous month.
WITH p AS (SELECT CAST(max(load_day) + 1 AS DATE) AS as_of FROM fetch_log),
s AS (SELECT tenant, max(load_day) AS last_day FROM {{stored_days_previous_month}} GROUP BY tenant),
r AS (
    SELECT t.tenant, coalesce(CAST(s.last_day + 1 AS DATE), CAST(p.as_of - 109 AS DATE)) AS start_day,
           CAST(p.as_of - 1 AS DATE) AS end_day
    FROM (SELECT DISTINCT tenant FROM seller_rates) t LEFT JOIN s ON t.tenant = s.tenant, p
)
SELECT tenant, CAST(unnest(generate_series(start_day, end_day, INTERVAL 1 DAY)) AS DATE) AS load_day
FROM r WHERE start_day <= end_day
