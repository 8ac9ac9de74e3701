-- SKUs sold over the period at an overall loss.
WITH d AS (SELECT tenant, sku, load_day, sum(profit_after_vat) AS p, sum(net_units) AS u
           FROM {{daily_pnl}} WHERE sku IS NOT NULL GROUP BY ALL)
SELECT tenant, sku, sum(p) AS profit, CAST(sum(u) AS BIGINT) AS net_units, count(*) FILTER (WHERE p < 0) AS loss_days
FROM d GROUP BY ALL HAVING sum(p) < 0 AND sum(u) > 0
