-- Spend of debited campaigns' first statistics day per seller, day and SKU.
WITH debited AS (SELECT DISTINCT tenant, load_day, advertId FROM ad_debits),
apps AS (
    SELECT s.tenant, s.load_day, s.advertId, unnest(s.days[1].apps) AS app
    FROM ad_stats s SEMI JOIN debited d
      ON s.tenant = d.tenant AND s.load_day = d.load_day AND s.advertId = d.advertId
),
entries AS (SELECT tenant, load_day, advertId, unnest(app.nms) AS nm FROM apps)
SELECT tenant, load_day, nm.nmId AS sku, CAST(sum(coalesce(nm.sum, 0)) AS DECIMAL(38, 4)) AS spend
FROM entries GROUP BY tenant, load_day, nm.nmId
