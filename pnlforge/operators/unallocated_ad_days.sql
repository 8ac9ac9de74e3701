-- Loadable seller-days with ad spend but no positive sales.
SELECT d.tenant, d.load_day, a.ad_total, d.day_sales
FROM {{day_sales_total}} d JOIN {{ad_spend_total}} a ON d.tenant = a.tenant AND d.load_day = a.load_day
WHERE a.ad_total <> 0 AND d.day_sales <= 0
