-- Trailing seven-calendar-day average of daily sales per seller.
WITH d AS (SELECT * FROM {{day_sales_total}})
SELECT a.tenant, a.load_day, a.day_sales, CAST(count(*) AS INTEGER) AS days_in_window,
       sum(CAST(b.day_sales AS DOUBLE)) / count(*) AS avg_sales
FROM d a JOIN d b ON a.tenant = b.tenant AND b.load_day BETWEEN a.load_day - 6 AND a.load_day
GROUP BY a.tenant, a.load_day, a.day_sales
