-- SKUs on a sheet with at least two distinct costs.
SELECT tenant, nm_id AS sku, count(*) AS rows, min(cost_rub) AS min_cost, max(cost_rub) AS max_cost,
       CAST(sum(cost_rub) AS DOUBLE) / count(cost_rub) AS mean_cost
FROM (SELECT DISTINCT ON (tenant, row_no) * FROM cost_sheet)
WHERE nm_id IS NOT NULL AND cost_rub IS NOT NULL
GROUP BY tenant, nm_id HAVING count(DISTINCT cost_rub) >= 2
