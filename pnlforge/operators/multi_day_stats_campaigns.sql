-- Statistics rows with more than one day and the spend of the ignored days.
WITH m AS (SELECT * FROM ad_stats WHERE len(days) > 1),
later AS (SELECT tenant, load_day, advertId, unnest(days[2:]) AS d FROM m),
apps AS (SELECT tenant, load_day, advertId, unnest(d.apps) AS app FROM later),
e AS (SELECT tenant, load_day, advertId, unnest(app.nms) AS nm FROM apps),
s AS (SELECT tenant, load_day, advertId, sum(coalesce(nm.sum, 0)) AS spend FROM e GROUP BY ALL),
h AS (SELECT tenant, load_day, advertId, CAST(max(len(days)) AS INTEGER) AS entries,
             min(days[1].date) AS first_date FROM m GROUP BY ALL)
SELECT h.tenant, h.load_day, h.advertId, h.entries, h.first_date,
       CAST(coalesce(s.spend, 0) AS DECIMAL(38, 4)) AS ignored_spend
FROM h LEFT JOIN s USING (tenant, load_day, advertId)
