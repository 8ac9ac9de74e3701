-- Logistics cost per delivered or refused unit per seller and SKU.
WITH g AS (
    SELECT tenant, sku, CAST(sum(logistics) AS DECIMAL(38, 4)) AS logistics,
           CAST(sum(delivered_units) AS BIGINT) AS deliveries, CAST(sum(refused_units) AS BIGINT) AS refusals
    FROM {{ledger_facts}} WHERE kind = 'logistics' AND sku IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN deliveries + refusals <> 0
               THEN CAST(logistics AS DOUBLE) / (deliveries + refusals) END AS cost_per_unit
FROM g
