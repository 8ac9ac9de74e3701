-- Distinct landed SKU and barcode texts with their lenient integer reading.
WITH pairs AS (
    SELECT rrd_id, 'nm_id' AS field, nm_id AS raw FROM ledger_lines WHERE nm_id IS NOT NULL
    UNION ALL
    SELECT rrd_id, 'barcode', barcode FROM ledger_lines WHERE barcode IS NOT NULL
),
g AS (SELECT field, raw, count(DISTINCT rrd_id) AS lines FROM pairs GROUP BY field, raw)
SELECT field, raw,
    CASE WHEN TRY_CAST(trim(raw) AS DECIMAL(38, 18)) = floor(TRY_CAST(trim(raw) AS DECIMAL(38, 18)))
         THEN TRY_CAST(TRY_CAST(trim(raw) AS DECIMAL(38, 18)) AS BIGINT) END AS parsed,
    lines
FROM g
