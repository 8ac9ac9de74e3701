-- Paid intake per seller, day and SKU; every feed row counts.
SELECT tenant, load_day, nmId AS sku, CAST(sum(coalesce(total, 0)) AS DECIMAL(38, 4)) AS intake_fee,
       CAST(sum(count) AS BIGINT) AS units, count(DISTINCT giId) AS supplies
FROM intake_charges GROUP BY tenant, load_day, nmId
