-- Net sales and distinct ledger currencies per loadable seller-day.
WITH f AS (
    SELECT tenant, load_day, sum(net_sales) AS day_sales, count(DISTINCT currency) AS currencies
    FROM {{ledger_facts}} GROUP BY tenant, load_day
)
SELECT l.tenant, l.load_day, CAST(coalesce(f.day_sales, 0) AS DECIMAL(38, 4)) AS day_sales,
       coalesce(f.currencies, 0) AS currencies
FROM {{loadable_days}} l LEFT JOIN f ON l.tenant = f.tenant AND l.load_day = f.load_day
