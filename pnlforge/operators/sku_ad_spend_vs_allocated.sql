-- Own ad spend against allocated ad cost per loadable seller-day and SKU.
WITH l AS (SELECT * FROM {{loadable_days}}),
dir AS (SELECT s.tenant, s.load_day, s.sku, s.spend FROM {{ad_spend_by_sku}} s
        SEMI JOIN l ON s.tenant = l.tenant AND s.load_day = l.load_day
        WHERE s.sku IS NOT NULL AND s.spend <> 0),
al AS (SELECT tenant, load_day, sku, sum(ad_cost) AS allocated FROM {{daily_pnl}}
       WHERE sku IS NOT NULL GROUP BY ALL HAVING sum(ad_cost) <> 0)
SELECT coalesce(dir.tenant, al.tenant) AS tenant, coalesce(dir.load_day, al.load_day) AS load_day,
       coalesce(dir.sku, al.sku) AS sku, CAST(coalesce(dir.spend, 0) AS DECIMAL(38, 4)) AS direct_spend,
       coalesce(al.allocated, 0) AS allocated,
       coalesce(al.allocated, 0) - CAST(coalesce(dir.spend, 0) AS DOUBLE) AS gap
FROM dir FULL JOIN al ON dir.tenant = al.tenant AND dir.load_day = al.load_day AND dir.sku = al.sku
