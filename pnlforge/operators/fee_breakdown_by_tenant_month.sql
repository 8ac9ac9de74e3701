-- Monthly marketplace costs per seller.
WITH g AS (
    SELECT tenant, CAST(date_trunc('month', load_day) AS DATE) AS month,
           CAST(sum(logistics) AS DECIMAL(38, 4)) AS logistics, CAST(sum(penalties) AS DECIMAL(38, 4)) AS penalties,
           CAST(sum(acceptance_fee) AS DECIMAL(38, 4)) AS acceptance_fee,
           CAST(sum(storage_fee) AS DECIMAL(38, 4)) AS storage_fee, sum(ad_cost) AS ad_cost,
           CAST(sum(commission) AS DECIMAL(38, 4)) AS commission
    FROM {{daily_pnl}} GROUP BY ALL
)
SELECT *, CAST(logistics AS DOUBLE) + CAST(penalties AS DOUBLE) + CAST(acceptance_fee AS DOUBLE)
          + CAST(storage_fee AS DOUBLE) + ad_cost + CAST(commission AS DOUBLE) AS total_fees
FROM g
