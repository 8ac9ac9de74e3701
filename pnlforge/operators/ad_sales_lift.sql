-- Sales on days with and without advertising, over every processed day since the product's first line.
WITH sales AS (SELECT tenant, load_day, sku, sum(net_sales) AS net_sales FROM {{ledger_facts}} WHERE sku IS NOT NULL GROUP BY ALL),
days AS (SELECT * FROM {{loadable_days}}),
firsts AS (SELECT s.tenant, s.sku, min(s.load_day) AS first_day FROM sales s SEMI JOIN days d ON d.tenant = s.tenant AND d.load_day = s.load_day GROUP BY ALL),
every_day AS (
    SELECT f.tenant, f.sku, d.load_day, coalesce(s.net_sales, 0) AS net_sales, coalesce(a.spend, 0) AS spend
    FROM firsts f JOIN days d ON d.tenant = f.tenant AND d.load_day >= f.first_day
    LEFT JOIN sales s ON s.tenant = f.tenant AND s.sku = f.sku AND s.load_day = d.load_day
    LEFT JOIN {{ad_spend_by_sku}} a ON a.tenant = f.tenant AND a.sku = f.sku AND a.load_day = d.load_day),
g AS (SELECT tenant, sku, count(*) FILTER (spend > 0) AS ad_days, count(*) FILTER (spend <= 0) AS other_days,
             CAST(sum(spend) FILTER (spend > 0) AS DECIMAL(38, 4)) AS spend,
             CAST(sum(net_sales) FILTER (spend > 0) AS DOUBLE) AS ad_sales, CAST(sum(net_sales) FILTER (spend <= 0) AS DOUBLE) AS other_sales
      FROM every_day GROUP BY ALL)
SELECT tenant, sku, ad_days, other_days, spend, ad_sales / ad_days AS sales_per_ad_day, other_sales / other_days AS sales_per_other_day,
       (ad_sales / ad_days - other_sales / other_days) * ad_days AS extra_sales
FROM g WHERE ad_days > 0 AND other_days > 0
