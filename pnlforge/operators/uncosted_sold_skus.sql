-- SKUs sold without a known unit cost.
WITH s AS (SELECT tenant, sku, CAST(sum(net_units) AS BIGINT) AS net_units,
                  CAST(sum(net_sales) AS DECIMAL(38, 4)) AS net_sales
           FROM {{daily_pnl}} WHERE sku IS NOT NULL GROUP BY ALL HAVING sum(net_units) <> 0),
c AS (SELECT tenant, sku FROM {{mean_unit_cost}} WHERE unit_cost IS NOT NULL)
SELECT s.tenant, s.sku, s.net_units, s.net_sales, s.tenant IN (SELECT tenant FROM cost_sheet) AS has_sheet
FROM s ANTI JOIN c ON s.tenant = c.tenant AND s.sku = c.sku
