-- Cumulative profit per seller through the processed days.
WITH d AS (SELECT tenant, load_day, sum(profit_after_vat) AS day_profit FROM {{daily_pnl}} GROUP BY ALL)
SELECT *, sum(day_profit) OVER (PARTITION BY tenant ORDER BY load_day) AS cumulative_profit FROM d
