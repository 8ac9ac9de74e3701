-- The corrected report over lines with recovered SKUs and a cost sheet completed by article codes, beside the report as it is.
WITH recovered AS (SELECT rrd_id, recovered_sku FROM {{recovered_line_skus}} WHERE recovered_sku IS NOT NULL),
known AS (SELECT DISTINCT tenant, sku FROM {{mean_unit_cost}} WHERE unit_cost IS NOT NULL),
coded AS (SELECT c.* FROM {{article_code_costs}} c ANTI JOIN known k ON k.tenant = c.tenant AND k.sku = c.sku),
repaired AS (
    WITH ledger_lines AS (SELECT l.* REPLACE (coalesce(CAST(r.recovered_sku AS VARCHAR), l.nm_id) AS nm_id)
                          FROM main.ledger_lines l LEFT JOIN recovered r ON r.rrd_id = l.rrd_id),
         cost_sheet AS (SELECT tenant, row_no, vendor_code, nm_id, CAST(cost_rub AS DOUBLE) AS cost_rub FROM main.cost_sheet
                        UNION ALL SELECT tenant, -sku, NULL, sku, unit_cost FROM coded)
    SELECT * FROM {{daily_pnl_corrected}}
),
both_reports AS (SELECT tenant, sku, net_units, 0 AS was, profit_after_vat AS now FROM repaired
                 UNION ALL SELECT tenant, sku, 0, profit_after_vat, 0 FROM {{daily_pnl}})
SELECT b.tenant, b.sku, CAST(sum(net_units) AS BIGINT) AS net_units,
       CASE WHEN any_value(k.sku) IS NOT NULL THEN 'sheet' WHEN any_value(c.sku) IS NOT NULL THEN 'article_code' ELSE 'none' END AS cost_source,
       sum(was) AS reported_profit, sum(now) AS repaired_profit
FROM both_reports b LEFT JOIN known k ON k.tenant = b.tenant AND k.sku = b.sku LEFT JOIN coded c ON c.tenant = b.tenant AND c.sku = b.sku
GROUP BY b.tenant, b.sku
