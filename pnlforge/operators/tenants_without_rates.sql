-- Sellers with landed data but no tax rate.
WITH seen AS (
    SELECT tenant FROM ledger_lines UNION SELECT tenant FROM card_pages
    UNION SELECT tenant FROM storage_charges UNION SELECT tenant FROM intake_charges
    UNION SELECT tenant FROM ad_debits UNION SELECT tenant FROM ad_stats
    UNION SELECT tenant FROM cost_sheet UNION SELECT tenant FROM fetch_log
),
l AS (SELECT tenant, count(DISTINCT rrd_id) AS n, min(load_day) AS first_day, max(load_day) AS last_day
      FROM ledger_lines GROUP BY tenant)
SELECT s.tenant, coalesce(l.n, 0) AS ledger_lines, l.first_day, l.last_day
FROM seen s LEFT JOIN l USING (tenant)
WHERE s.tenant IS NOT NULL AND s.tenant NOT IN (SELECT tenant FROM seller_rates)
