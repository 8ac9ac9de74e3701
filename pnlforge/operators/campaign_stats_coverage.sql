-- Coverage of debited campaigns by usable statistics per seller and day.
WITH days AS (SELECT tenant, load_day FROM ad_stats UNION SELECT tenant, load_day FROM ad_debits),
deb AS (SELECT DISTINCT tenant, load_day, advertId FROM ad_debits),
anys AS (SELECT DISTINCT tenant, load_day, advertId FROM ad_stats),
apps AS (SELECT tenant, load_day, advertId, unnest(days[1].apps) AS app FROM ad_stats),
usable AS (SELECT DISTINCT tenant, load_day, advertId FROM (
    SELECT tenant, load_day, advertId, unnest(app.nms) AS nm FROM apps)),
per AS (
    SELECT d.tenant, d.load_day, count(*) AS debited,
           count(u.advertId) AS covered,
           count(*) FILTER (WHERE a.advertId IS NOT NULL AND u.advertId IS NULL) AS empty,
           count(*) FILTER (WHERE a.advertId IS NULL) AS missing
    FROM deb d LEFT JOIN usable u USING (tenant, load_day, advertId)
    LEFT JOIN anys a USING (tenant, load_day, advertId)
    GROUP BY ALL
),
so AS (SELECT tenant, load_day, count(*) AS n FROM (SELECT * FROM anys EXCEPT SELECT * FROM deb) GROUP BY ALL)
SELECT x.tenant, x.load_day, coalesce(p.debited, 0) AS debited, coalesce(p.covered, 0) AS covered,
       coalesce(p.empty, 0) AS empty, coalesce(p.missing, 0) AS missing, coalesce(so.n, 0) AS stats_only
FROM days x LEFT JOIN per p USING (tenant, load_day) LEFT JOIN so USING (tenant, load_day)
