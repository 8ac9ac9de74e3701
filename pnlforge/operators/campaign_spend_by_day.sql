-- Debited amount and statistics spend per seller, day and campaign.
WITH k AS (SELECT tenant, load_day, advertId FROM ad_stats UNION SELECT tenant, load_day, advertId FROM ad_debits),
d AS (SELECT tenant, load_day, advertId, sum(coalesce(updSum, 0)) AS debited
      FROM (SELECT DISTINCT ON (updNum) * FROM ad_debits) GROUP BY ALL),
apps AS (SELECT tenant, load_day, advertId, unnest(days[1].apps) AS app FROM ad_stats),
e AS (SELECT tenant, load_day, advertId, unnest(app.nms) AS nm FROM apps),
s AS (SELECT tenant, load_day, advertId, sum(coalesce(nm.sum, 0)) AS spend, count(DISTINCT nm.nmId) AS skus
      FROM e GROUP BY ALL)
SELECT k.tenant, k.load_day, k.advertId, CAST(coalesce(d.debited, 0) AS DECIMAL(38, 4)) AS debited,
       CAST(coalesce(s.spend, 0) AS DECIMAL(38, 4)) AS stats_spend, coalesce(s.skus, 0) AS skus
FROM k LEFT JOIN d USING (tenant, load_day, advertId) LEFT JOIN s USING (tenant, load_day, advertId)
