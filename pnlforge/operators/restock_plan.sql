-- Stock since the latest count against the sales of the last 28 days.
WITH run AS (SELECT CAST(max(load_day) + 1 AS DATE) AS as_of FROM fetch_log),
facts AS (SELECT f.* FROM {{ledger_facts}} f, run WHERE load_day < as_of AND sku IS NOT NULL),
selling AS (SELECT tenant, sku, sum(net_units) AS sold FROM facts, run WHERE load_day >= as_of - 28 GROUP BY ALL HAVING sum(net_units) > 0),
counts AS (SELECT tenant, nmId AS sku, load_day, sum(units) AS units FROM stock_counts, run
           WHERE units IS NOT NULL AND nmId IS NOT NULL AND load_day < as_of GROUP BY ALL),
latest AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY tenant, sku ORDER BY load_day DESC) = 1),
stock AS (
    SELECT s.tenant, s.sku, s.sold, l.load_day AS counted_on,
           greatest(0, l.units
               + coalesce((SELECT sum("count") FROM intake_charges i, run WHERE i.tenant = s.tenant AND i.nmId = s.sku AND i.load_day > l.load_day AND i.load_day < as_of), 0)
               - coalesce((SELECT sum(net_units) FROM facts f WHERE f.tenant = s.tenant AND f.sku = s.sku AND f.load_day > l.load_day), 0)) AS units_left
    FROM selling s LEFT JOIN latest l ON l.tenant = s.tenant AND l.sku = s.sku)
SELECT tenant, sku, CAST(sold AS BIGINT) AS sold, counted_on, CASE WHEN counted_on IS NOT NULL THEN CAST(units_left AS BIGINT) END AS units_left,
       CASE WHEN counted_on IS NOT NULL THEN units_left / (sold / 28.0) END AS days_left,
       CASE WHEN counted_on IS NOT NULL THEN CAST(greatest(0, sold - units_left) AS BIGINT) END AS restock_units
FROM stock
