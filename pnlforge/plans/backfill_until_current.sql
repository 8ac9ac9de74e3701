-- The backfilled report, each row with the position of its day among the seller's loadable days.
WITH r AS (SELECT tenant, load_day, CAST(row_number() OVER (PARTITION BY tenant ORDER BY load_day) AS INTEGER) AS round
           FROM {{loadable_days}})
SELECT p.tenant, p.load_day, r.round, p.report_date, p.currency, p.subject, p.sku, p.net_sales, p.ad_cost,
       p.payout, p.profit_after_vat
FROM {{daily_pnl}} p JOIN r ON p.tenant = r.tenant AND p.load_day = r.load_day
