-- Catalogue SKUs without any settlement line of the seller.
WITH c AS (SELECT * FROM {{catalog_cards}}),
sold AS (SELECT DISTINCT tenant, sku FROM {{ledger_facts}} WHERE sku IS NOT NULL)
SELECT c.tenant, c.sku, count(DISTINCT c.subject) AS subjects
FROM c ANTI JOIN sold s ON c.tenant = s.tenant AND c.sku = s.sku
GROUP BY c.tenant, c.sku
