-- Unweighted mean sheet cost per seller and SKU.
SELECT tenant, nm_id AS sku, CAST(sum(cost_rub) AS DOUBLE) / count(cost_rub) AS unit_cost,
       count(*) AS cost_rows
FROM (SELECT DISTINCT ON (tenant, row_no) * FROM cost_sheet)
WHERE nm_id IS NOT NULL
GROUP BY tenant, nm_id
