-- Fines per seller and month.
SELECT tenant, CAST(date_trunc('month', load_day) AS DATE) AS month, count(*) AS lines,
       CAST(sum(penalties) AS DECIMAL(38, 4)) AS penalties, count(DISTINCT sku) AS skus,
       count(DISTINCT kind) AS kinds
FROM {{ledger_facts}} WHERE penalties <> 0 GROUP BY ALL
