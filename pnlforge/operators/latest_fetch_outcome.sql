-- Attempts and latest outcome per seller, source and day.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY tenant, source, load_day
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
           ((http_status IN (200, 204) OR (source = 'ad_debits' AND http_status = 400))
            AND error IS NULL) AS ok_row
    FROM fetch_log
),
g AS (
    SELECT tenant, source, load_day, count(DISTINCT fetched_at) AS attempts,
           bool_or(NOT ok_row) AS any_failed
    FROM r GROUP BY ALL
)
SELECT g.tenant, g.source, g.load_day, g.attempts, r.http_status, r.error, r.ok_row AS ok,
       r.ok_row AND g.any_failed AS recovered
FROM g JOIN r ON g.tenant = r.tenant AND g.source = r.source AND g.load_day = r.load_day AND r.rn = 1
