-- Statistics spend against debited amounts per seller and day.
WITH t AS (SELECT * FROM {{ad_spend_total}}),
docs AS (SELECT DISTINCT ON (updNum) * FROM ad_debits),
d AS (
    SELECT tenant, load_day, sum(coalesce(updSum, 0)) AS debited_all,
           sum(CASE WHEN paymentType IN ('Баланс', 'Счёт') THEN coalesce(updSum, 0) ELSE 0 END) AS debited_paid
    FROM docs GROUP BY ALL
),
so AS (
    SELECT tenant, load_day, count(*) AS n FROM (
        SELECT DISTINCT tenant, load_day, advertId FROM ad_stats
        EXCEPT SELECT DISTINCT tenant, load_day, advertId FROM docs) GROUP BY ALL
)
SELECT t.tenant, t.load_day, t.ad_total AS stats_total,
       CAST(coalesce(d.debited_all, 0) AS DECIMAL(38, 4)) AS debited_all,
       CAST(coalesce(d.debited_paid, 0) AS DECIMAL(38, 4)) AS debited_paid,
       CAST(coalesce(d.debited_all, 0) - t.ad_total AS DECIMAL(38, 4)) AS gap,
       coalesce(so.n, 0) AS stats_only_campaigns
FROM t LEFT JOIN d ON t.tenant = d.tenant AND t.load_day = d.load_day
LEFT JOIN so ON t.tenant = so.tenant AND t.load_day = so.load_day
