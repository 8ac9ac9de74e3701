-- Paid storage per seller, day and SKU; identical rows count once.
SELECT tenant, load_day, nmId AS sku, CAST(sum(coalesce(warehousePrice, 0)) AS DECIMAL(38, 4)) AS storage_fee,
       count(*) AS charges
FROM (SELECT DISTINCT tenant, load_day, nmId, warehouse, warehousePrice FROM storage_charges)
GROUP BY tenant, load_day, nmId
