-- Rows of the per-seller CSV export: the report with null keys written as 0.
SELECT tenant, report_date, coalesce(currency, '0') AS currency, coalesce(subject, '0') AS subject,
       coalesce(sku, 0) AS sku, net_units, net_sales, payable, storage_fee, ad_cost, payout, profit_after_vat
FROM {{daily_pnl}}
