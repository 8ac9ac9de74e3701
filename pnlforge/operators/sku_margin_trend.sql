-- Weekly margins per seller and SKU: the latest, and the slope of a straight line through them.
WITH w AS (SELECT tenant, sku, CAST(date_trunc('week', load_day) AS DATE) AS week,
                  sum(profit_after_vat) / CAST(sum(net_realized) AS DOUBLE) AS margin
           FROM {{daily_pnl}} WHERE sku IS NOT NULL GROUP BY ALL HAVING sum(net_realized) > 0)
SELECT tenant, sku, count(*) AS weeks, arg_max(margin, week) AS last_margin,
       regr_slope(margin, date_diff('day', DATE '2020-01-06', week) / 7.0) AS slope
FROM w GROUP BY tenant, sku HAVING count(*) >= 2
