-- The report per seller and calendar month.
SELECT tenant, CAST(date_trunc('month', load_day) AS DATE) AS month, count(DISTINCT load_day) AS days,
       CAST(sum(net_units) AS BIGINT) AS net_units, CAST(sum(net_sales) AS DECIMAL(38, 4)) AS net_sales,
       CAST(sum(payable) AS DECIMAL(38, 4)) AS payable, CAST(sum(storage_fee) AS DECIMAL(38, 4)) AS storage_fee,
       sum(ad_cost) AS ad_cost, sum(payout) AS payout, sum(tax) AS tax, sum(vat) AS vat, sum(cogs) AS cogs,
       sum(profit_after_vat) AS profit_after_vat
FROM {{daily_pnl}} GROUP BY ALL
