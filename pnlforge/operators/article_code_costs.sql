-- Unit cost of every SKU from the sheet rows that carry one of its article codes.
WITH codes AS (
    SELECT DISTINCT f.tenant, f.sku, nullif(trim(regexp_replace(trim(lower(l.sa_name)), '\([^()]*\)$', '')), '') AS code
    FROM ledger_lines l JOIN {{ledger_facts}} f ON f.rrd_id = l.rrd_id WHERE f.sku IS NOT NULL),
sheet AS (SELECT DISTINCT tenant, row_no, cost_rub, nullif(trim(regexp_replace(trim(lower(vendor_code)), '\([^()]*\)$', '')), '') AS code
          FROM cost_sheet WHERE cost_rub IS NOT NULL),
matched AS (SELECT DISTINCT c.tenant, c.sku, s.row_no, s.cost_rub FROM codes c JOIN sheet s ON s.tenant = c.tenant AND s.code = c.code)
SELECT tenant, sku, count(*) AS sheet_rows, avg(CAST(cost_rub AS DOUBLE)) AS unit_cost FROM matched GROUP BY ALL
