-- Payout and earnings per seller-day of the report.
SELECT tenant, load_day, CAST(sum(payable) AS DECIMAL(38, 4)) AS payable,
       CAST(sum(logistics) AS DECIMAL(38, 4)) AS logistics, CAST(sum(storage_fee) AS DECIMAL(38, 4)) AS storage_fee,
       sum(ad_cost) AS ad_cost, sum(payout) AS payout, sum(tax) AS tax, sum(cogs) AS cogs,
       sum(profit_after_vat) AS profit_after_vat
FROM {{daily_pnl}} GROUP BY tenant, load_day
