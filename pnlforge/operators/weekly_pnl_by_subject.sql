-- The report per seller, week (from Monday) and subject.
SELECT tenant, CAST(date_trunc('week', load_day) AS DATE) AS week, subject,
       CAST(sum(net_units) AS BIGINT) AS net_units, CAST(sum(net_sales) AS DECIMAL(38, 4)) AS net_sales,
       sum(ad_cost) AS ad_cost, sum(profit_after_vat) AS profit_after_vat
FROM {{daily_pnl}} GROUP BY ALL
