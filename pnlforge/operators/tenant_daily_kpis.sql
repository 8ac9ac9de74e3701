-- Daily ratios per seller from the report.
WITH p AS (SELECT * FROM {{daily_pnl}}),
act AS (SELECT tenant, load_day, count(*) AS n FROM (
            SELECT tenant, load_day, sku FROM p WHERE sku IS NOT NULL GROUP BY ALL HAVING sum(net_units) <> 0)
        GROUP BY ALL),
d AS (SELECT tenant, load_day, CAST(sum(net_units) AS BIGINT) AS net_units,
             CAST(sum(net_sales) AS DECIMAL(38, 4)) AS net_sales, CAST(sum(net_realized) AS DECIMAL(38, 4)) AS net_realized,
             sum(commission) AS commission, sum(ad_cost) AS ad_cost, sum(profit_after_vat) AS profit
      FROM p GROUP BY ALL)
SELECT d.tenant, d.load_day, d.net_units, d.net_sales, d.net_realized,
       CASE WHEN d.net_sales <> 0 THEN CAST(d.commission AS DOUBLE) / CAST(d.net_sales AS DOUBLE) END AS commission_rate,
       CASE WHEN d.net_sales <> 0 THEN d.ad_cost / CAST(d.net_sales AS DOUBLE) END AS ad_share,
       CASE WHEN d.net_realized <> 0 THEN d.profit / CAST(d.net_realized AS DOUBLE) END AS margin,
       coalesce(act.n, 0) AS active_skus
FROM d LEFT JOIN act USING (tenant, load_day)
