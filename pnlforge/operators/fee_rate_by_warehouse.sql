-- Storage fee of one unit and day per warehouse, from charges whose stock was counted.
WITH c AS (SELECT tenant, load_day, nmId, warehouse, sum(coalesce(warehousePrice, 0)) AS fee
           FROM (SELECT DISTINCT * FROM storage_charges) GROUP BY ALL),
u AS (SELECT tenant, load_day, nmId, warehouse, sum(coalesce(units, 0)) AS units FROM stock_counts GROUP BY ALL),
both_sides AS (
    SELECT c.warehouse, c.fee, u.units FROM c JOIN u
      ON c.tenant = u.tenant AND c.load_day = u.load_day AND c.nmId IS NOT DISTINCT FROM u.nmId
     AND c.warehouse IS NOT DISTINCT FROM u.warehouse
    WHERE u.units > 0),
names AS (SELECT warehouse FROM c UNION SELECT warehouse FROM u)
SELECT n.warehouse,
       CAST(coalesce((SELECT sum(fee) FROM c WHERE c.warehouse IS NOT DISTINCT FROM n.warehouse), 0) AS DECIMAL(38, 4)) AS storage_fee,
       CAST(coalesce((SELECT sum(units) FROM u WHERE u.warehouse IS NOT DISTINCT FROM n.warehouse), 0) AS BIGINT) AS unit_days,
       CAST(coalesce(m.fee, 0) AS DECIMAL(38, 4)) AS matched_fee, CAST(coalesce(m.units, 0) AS BIGINT) AS matched_unit_days,
       CAST(m.fee AS DOUBLE) / m.units AS fee_per_unit_day
FROM names n LEFT JOIN (SELECT warehouse, sum(fee) AS fee, sum(units) AS units FROM both_sides GROUP BY warehouse) m
  ON m.warehouse IS NOT DISTINCT FROM n.warehouse
