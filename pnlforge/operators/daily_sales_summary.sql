-- Ledger facts of loadable seller-days plus zero spine rows, summed per summary key.
WITH l AS (SELECT * FROM {{loadable_days}}),
f AS (SELECT f.* FROM {{ledger_facts}} f SEMI JOIN l ON f.tenant = l.tenant AND f.load_day = l.load_day),
rows AS (
    SELECT tenant, load_day, report_date, currency, subject, sku, refused_units, delivered_units,
           net_units, returned_units, net_sales, returns_amount, gross_realized, payable,
           logistics, penalties, acceptance_fee
    FROM f
    UNION ALL
    SELECT tenant, load_day, report_date, currency, subject, sku, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0
    FROM {{zero_spine}}
)
SELECT tenant, load_day, report_date, currency, subject, sku,
    CAST(sum(refused_units) AS BIGINT) AS refused_units,
    CAST(sum(delivered_units) AS BIGINT) AS delivered_units,
    CAST(sum(net_units) AS BIGINT) AS net_units,
    CAST(sum(returned_units) AS BIGINT) AS returned_units,
    CAST(sum(net_sales) AS DECIMAL(38, 4)) AS net_sales,
    CAST(sum(returns_amount) AS DECIMAL(38, 4)) AS returns_amount,
    CAST(sum(gross_realized) AS DECIMAL(38, 4)) AS gross_realized,
    CAST(sum(gross_realized) + sum(returns_amount) AS DECIMAL(38, 4)) AS net_realized,
    CAST(sum(payable) AS DECIMAL(38, 4)) AS payable,
    CAST(sum(logistics) AS DECIMAL(38, 4)) AS logistics,
    CAST(sum(penalties) AS DECIMAL(38, 4)) AS penalties,
    CAST(sum(acceptance_fee) AS DECIMAL(38, 4)) AS acceptance_fee
FROM rows
GROUP BY tenant, load_day, report_date, currency, subject, sku
