-- Campaigns debited per seller and day, each document once.
SELECT tenant, load_day, advertId, count(DISTINCT updNum) AS documents,
       CAST(sum(coalesce(updSum, 0)) AS DECIMAL(38, 4)) AS debited
FROM (SELECT DISTINCT ON (updNum) * FROM ad_debits)
GROUP BY tenant, load_day, advertId
