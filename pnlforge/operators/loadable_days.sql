-- Seller-days of the backfill window (109 days before the day after the last
-- landed day) that can be processed: succeeded ledger days before the first failure.
WITH win AS (
    SELECT CAST(max(load_day) + 1 - 109 AS DATE) AS first_day, CAST(max(load_day) AS DATE) AS last_day
    FROM fetch_log
),
ranked AS (
    SELECT f.tenant, f.load_day, f.http_status, f.error,
           row_number() OVER (PARTITION BY f.tenant, f.load_day
                              ORDER BY f.fetched_at DESC, f.fetch_id DESC) AS rn
    FROM fetch_log f, win
    WHERE f.source = 'ledger' AND f.load_day BETWEEN win.first_day AND win.last_day
      AND f.tenant IN (SELECT tenant FROM seller_rates)
),
outcome AS (
    SELECT tenant, load_day, (http_status IN (200, 204) AND error IS NULL) AS ok,
           http_status = 204 AS no_content
    FROM ranked WHERE rn = 1
),
stops AS (SELECT tenant, min(load_day) AS stop FROM outcome WHERE NOT ok GROUP BY tenant)
SELECT o.tenant, o.load_day, o.no_content
FROM outcome o LEFT JOIN stops s ON o.tenant = s.tenant
WHERE o.ok AND (s.stop IS NULL OR o.load_day < s.stop)
