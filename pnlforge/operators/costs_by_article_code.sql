-- Unit costs of uncosted products through article codes.
SELECT u.tenant, u.sku, u.net_units, coalesce(f.sheet_rows, 0) AS sheet_rows, f.unit_cost, f.unit_cost * u.net_units AS missing_cogs
FROM {{uncosted_sold_skus}} u LEFT JOIN {{article_code_costs}} f ON f.tenant = u.tenant AND f.sku = u.sku
