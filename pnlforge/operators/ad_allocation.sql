-- Summary rows of days with ad spend and their share, plus unallocated rows.
WITH s AS (SELECT * FROM {{daily_sales_summary}}),
a AS (SELECT * FROM {{ad_spend_total}} WHERE ad_total <> 0),
d AS (SELECT * FROM {{day_sales_total}})
SELECT s.tenant, s.load_day, s.report_date, s.currency, s.subject, s.sku, FALSE AS extra, s.net_sales,
       CASE WHEN d.day_sales > 0
            THEN CAST(s.net_sales AS DOUBLE) * (CAST(a.ad_total AS DOUBLE) / CAST(d.day_sales AS DOUBLE))
            ELSE 0.0 END AS ad_cost
FROM s JOIN a ON s.tenant = a.tenant AND s.load_day = a.load_day
JOIN d ON s.tenant = d.tenant AND s.load_day = d.load_day
UNION ALL
SELECT d.tenant, d.load_day, d.load_day, 'RUB', NULL, NULL, TRUE, CAST(0 AS DECIMAL(38, 4)),
       CAST(a.ad_total AS DOUBLE)
FROM d JOIN a ON d.tenant = a.tenant AND d.load_day = a.load_day WHERE d.day_sales <= 0
