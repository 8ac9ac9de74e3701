-- Currencies of each seller's lines, as landed.
WITH g AS (SELECT tenant, currency, count(*) AS lines, CAST(sum(net_sales) AS DECIMAL(38, 4)) AS net_sales
           FROM {{ledger_facts}} GROUP BY ALL)
SELECT *, lines / sum(lines) OVER (PARTITION BY tenant) AS line_share FROM g
