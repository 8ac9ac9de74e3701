-- Share of sold units that came back per seller and SKU.
WITH f AS (SELECT * FROM {{ledger_facts}} WHERE sku IS NOT NULL AND kind IN ('sale', 'return')),
g AS (SELECT tenant, sku, CAST(sum(CASE WHEN kind = 'sale' THEN net_units ELSE 0 END) AS BIGINT) AS sold_units,
             CAST(sum(returned_units) AS BIGINT) AS returned_units
      FROM f GROUP BY ALL)
SELECT *, CASE WHEN sold_units <> 0 THEN returned_units / sold_units END AS return_rate FROM g
