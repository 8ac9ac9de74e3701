-- Ledger intake fee against the intake feed per seller and day.
WITH l AS (SELECT tenant, load_day, sum(acceptance_fee) AS fee FROM {{ledger_facts}} GROUP BY ALL),
i AS (SELECT tenant, load_day, sum(coalesce(total, 0)) AS fee FROM intake_charges GROUP BY ALL)
SELECT coalesce(l.tenant, i.tenant) AS tenant, coalesce(l.load_day, i.load_day) AS load_day,
       CAST(coalesce(l.fee, 0) AS DECIMAL(38, 4)) AS ledger_fee,
       CAST(coalesce(i.fee, 0) AS DECIMAL(38, 4)) AS intake_fee,
       CAST(coalesce(l.fee, 0) - coalesce(i.fee, 0) AS DECIMAL(38, 4)) AS gap
FROM l FULL JOIN i ON l.tenant = i.tenant AND l.load_day = i.load_day
