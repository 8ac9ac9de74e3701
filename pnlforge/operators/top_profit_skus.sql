-- Each seller's ten most profitable SKUs.
WITH g AS (SELECT tenant, sku, sum(profit_after_vat) AS profit, CAST(sum(net_units) AS BIGINT) AS net_units
           FROM {{daily_pnl}} WHERE sku IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY profit DESC, sku ASC) AS rank FROM g)
SELECT tenant, CAST(rank AS INTEGER) AS rank, sku, profit, net_units FROM r WHERE rank <= 10
