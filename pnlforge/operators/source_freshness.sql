-- Per seller and feed: last day whose latest attempt is usable, its lag behind the
-- day after the last landed day, failed days and the latest attempt time.
WITH o AS (SELECT * FROM {{latest_fetch_outcome}}),
a AS (SELECT tenant, source, max(fetched_at) AS last_attempt_at FROM fetch_log GROUP BY ALL),
g AS (SELECT tenant, source, max(load_day) FILTER (WHERE ok) AS last_ok_day,
             count(*) FILTER (WHERE NOT ok) AS failed_days
      FROM o GROUP BY ALL)
SELECT g.tenant, g.source, g.last_ok_day,
       CAST(date_diff('day', g.last_ok_day, (SELECT CAST(max(load_day) + 1 AS DATE) FROM fetch_log)) - 1 AS INTEGER)
           AS days_behind,
       g.failed_days, a.last_attempt_at
FROM g JOIN a ON g.tenant = a.tenant AND g.source = a.source
