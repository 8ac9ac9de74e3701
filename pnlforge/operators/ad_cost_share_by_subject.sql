-- Allocated ad cost per seller-day and subject with its share of the day.
WITH g AS (SELECT tenant, load_day, subject, sum(ad_cost) AS ad_cost
           FROM {{daily_pnl}} WHERE ad_cost <> 0 GROUP BY ALL)
SELECT *, CASE WHEN sum(ad_cost) OVER (PARTITION BY tenant, load_day) <> 0
               THEN ad_cost / sum(ad_cost) OVER (PARTITION BY tenant, load_day) END AS share
FROM g
