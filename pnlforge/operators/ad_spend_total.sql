-- The day's advertising spend per seller, over seller-days in either ad feed.
WITH debited AS (SELECT DISTINCT tenant, load_day, advertId FROM ad_debits),
apps AS (
    SELECT s.tenant, s.load_day, s.advertId, unnest(s.days[1].apps) AS app
    FROM ad_stats s SEMI JOIN debited d
      ON s.tenant = d.tenant AND s.load_day = d.load_day AND s.advertId = d.advertId
),
entries AS (SELECT tenant, load_day, advertId, unnest(app.nms) AS nm FROM apps),
totals AS (
    SELECT tenant, load_day, sum(coalesce(nm.sum, 0)) AS ad_total, count(DISTINCT advertId) AS campaigns
    FROM entries GROUP BY tenant, load_day
),
days AS (SELECT tenant, load_day FROM ad_stats UNION SELECT tenant, load_day FROM ad_debits)
SELECT d.tenant, d.load_day, CAST(coalesce(t.ad_total, 0) AS DECIMAL(38, 4)) AS ad_total,
       coalesce(t.campaigns, 0) AS campaigns
FROM days d LEFT JOIN totals t ON d.tenant = t.tenant AND d.load_day = t.load_day
