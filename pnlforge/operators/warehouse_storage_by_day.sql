-- Paid storage per seller, day and warehouse; identical rows count once.
SELECT tenant, load_day, warehouse, CAST(sum(coalesce(warehousePrice, 0)) AS DECIMAL(38, 4)) AS storage_fee,
       count(DISTINCT nmId) AS skus, count(*) FILTER (WHERE warehousePrice < 0) AS refunds
FROM (SELECT DISTINCT tenant, load_day, nmId, warehouse, warehousePrice FROM storage_charges)
GROUP BY tenant, load_day, warehouse
