-- Seller-days a report run as of the first day of the previous month stores: its
-- loadable days that produce at least one report row (a catalogue card, a ledger
-- line, a storage charge or advertising spend on the day).
WITH params AS (
    SELECT CAST(date_trunc('month', date_trunc('month', max(load_day) + 1) - INTERVAL 1 DAY) AS DATE) AS run
    FROM fetch_log
),
win AS (SELECT CAST(run - 109 AS DATE) AS first_day, CAST(run - 1 AS DATE) AS last_day FROM params),
ranked AS (
    SELECT f.tenant, f.load_day, f.http_status, f.error,
           row_number() OVER (PARTITION BY f.tenant, f.load_day ORDER BY f.fetched_at DESC, f.fetch_id DESC) AS rn
    FROM fetch_log f, win
    WHERE f.source = 'ledger' AND f.load_day BETWEEN win.first_day AND win.last_day
      AND f.tenant IN (SELECT tenant FROM seller_rates)
),
outcome AS (SELECT tenant, load_day, (http_status IN (200, 204) AND error IS NULL) AS ok FROM ranked WHERE rn = 1),
stops AS (SELECT tenant, min(load_day) AS stop FROM outcome WHERE NOT ok GROUP BY tenant),
loadable AS (
    SELECT o.tenant, o.load_day FROM outcome o LEFT JOIN stops s ON o.tenant = s.tenant
    WHERE o.ok AND (s.stop IS NULL OR o.load_day < s.stop)
),
cards AS (SELECT DISTINCT tenant FROM (SELECT tenant, unnest(cards) AS c FROM card_pages) WHERE c.nmID IS NOT NULL),
lines AS (SELECT DISTINCT tenant, load_day FROM ledger_lines),
stored AS (SELECT DISTINCT tenant, load_day FROM storage_charges),
ads AS (SELECT tenant, load_day FROM {{ad_spend_total}} WHERE ad_total <> 0)
SELECT l.tenant, l.load_day FROM loadable l
WHERE l.tenant IN (SELECT tenant FROM cards)
   OR EXISTS (SELECT 1 FROM lines x WHERE x.tenant = l.tenant AND x.load_day = l.load_day)
   OR EXISTS (SELECT 1 FROM stored x WHERE x.tenant = l.tenant AND x.load_day = l.load_day)
   OR EXISTS (SELECT 1 FROM ads x WHERE x.tenant = l.tenant AND x.load_day = l.load_day)
