-- Net sales per seller and upper-cased brand.
WITH f AS (SELECT * FROM {{ledger_facts}}),
b AS (SELECT DISTINCT ON (rrd_id) rrd_id, upper(brand_name) AS brand FROM ledger_lines)
SELECT f.tenant, b.brand, count(*) AS lines, CAST(sum(f.net_units) AS BIGINT) AS net_units,
       CAST(sum(f.net_sales) AS DECIMAL(38, 4)) AS net_sales, count(DISTINCT f.sku) AS skus
FROM f JOIN b USING (rrd_id) GROUP BY f.tenant, b.brand
