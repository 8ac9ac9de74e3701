-- Final state of the streamed ledger summary per seller, day and kind.
SELECT tenant, load_day, kind, count(*) AS lines, CAST(sum(net_units) AS BIGINT) AS net_units,
       CAST(sum(net_sales) AS DECIMAL(38, 4)) AS net_sales, CAST(sum(payable) AS DECIMAL(38, 4)) AS payable
FROM {{ledger_facts}} GROUP BY ALL
