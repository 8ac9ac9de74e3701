-- Campaign spend against its share of the advertised products' net sales.
WITH debited AS (SELECT DISTINCT tenant, load_day, advertId FROM ad_debits),
apps AS (SELECT s.tenant, s.load_day, s.advertId, unnest(s.days[1].apps) AS app
         FROM ad_stats s SEMI JOIN debited d
           ON s.tenant = d.tenant AND s.load_day = d.load_day AND s.advertId = d.advertId),
entries AS (SELECT tenant, load_day, advertId, unnest(app.nms) AS nm FROM apps),
spend AS (SELECT e.tenant, e.load_day, e.advertId, e.nm.nmId AS sku, sum(e.nm.sum) AS spend
          FROM entries e SEMI JOIN {{loadable_days}} l ON e.tenant = l.tenant AND e.load_day = l.load_day
          GROUP BY ALL HAVING sum(e.nm.sum) > 0),
sales AS (SELECT tenant, load_day, sku, sum(net_sales) AS net_sales FROM {{ledger_facts}} GROUP BY ALL),
shared AS (SELECT s.*, CAST(x.net_sales AS DOUBLE) * CAST(s.spend AS DOUBLE)
                       / CAST(sum(s.spend) OVER (PARTITION BY s.tenant, s.load_day, s.sku) AS DOUBLE) AS sold
           FROM spend s LEFT JOIN sales x ON x.tenant = s.tenant AND x.load_day = s.load_day AND x.sku = s.sku),
g AS (SELECT tenant, advertId, count(DISTINCT load_day) AS days, count(DISTINCT sku) AS skus,
             CAST(sum(spend) AS DECIMAL(38, 4)) AS spend, coalesce(sum(sold), 0) AS attributed_sales
      FROM shared GROUP BY tenant, advertId)
SELECT *, CASE WHEN attributed_sales > 0 THEN CAST(spend AS DOUBLE) / attributed_sales END AS ad_share FROM g
