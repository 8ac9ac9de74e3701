-- Lines without a readable SKU, and the one SKU that their seller's barcode points to.
WITH ids AS (SELECT field, raw, parsed FROM {{parsed_ledger_ids}}),
lines AS (SELECT DISTINCT l.rrd_id, l.tenant, s.parsed AS sku, b.parsed AS barcode
          FROM ledger_lines l LEFT JOIN ids s ON s.field = 'nm_id' AND s.raw = l.nm_id
          LEFT JOIN ids b ON b.field = 'barcode' AND b.raw = l.barcode),
known AS (SELECT tenant, barcode, count(DISTINCT sku) AS candidates, min(sku) AS sku
          FROM lines WHERE barcode IS NOT NULL AND sku IS NOT NULL GROUP BY ALL)
SELECT f.rrd_id, f.tenant, f.load_day, l.barcode, coalesce(k.candidates, 0) AS candidates,
       CASE WHEN k.candidates = 1 THEN k.sku END AS recovered_sku, f.net_sales, f.payable
FROM {{ledger_facts}} f JOIN lines l ON l.rrd_id = f.rrd_id
LEFT JOIN known k ON k.tenant = l.tenant AND k.barcode = l.barcode
WHERE f.sku IS NULL
