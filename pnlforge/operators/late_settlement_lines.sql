-- Lines settled on a date other than the requested day.
SELECT tenant, load_day, report_date, CAST(load_day - report_date AS INTEGER) AS lag_days, count(*) AS lines,
       CAST(sum(net_sales) AS DECIMAL(38, 4)) AS net_sales, CAST(sum(payable) AS DECIMAL(38, 4)) AS payable
FROM {{ledger_facts}} WHERE report_date IS NOT NULL AND report_date <> load_day
GROUP BY tenant, load_day, report_date
