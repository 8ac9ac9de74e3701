-- Mean price and break-even price per seller and sold SKU, from the corrected report.
WITH s AS (
    SELECT tenant, sku, CAST(sum(net_units) AS BIGINT) AS net_units, CAST(sum(net_sales) AS DOUBLE) AS sales,
           CAST(sum(payable) AS DOUBLE) - sum(tax) - sum(vat) AS left_over,
           CAST(sum(logistics + penalties + acceptance_fee + storage_fee) AS DOUBLE) + sum(ad_cost) + sum(cogs) AS costs
    FROM {{daily_pnl_corrected}} WHERE sku IS NOT NULL GROUP BY tenant, sku
    HAVING sum(net_units) > 0 AND sum(net_sales) > 0
)
SELECT tenant, sku, net_units, sales / net_units AS price, left_over / sales AS kept, costs / net_units AS unit_burden,
       CASE WHEN left_over > 0 THEN (costs / net_units) / (left_over / sales) END AS break_even_price
FROM s
