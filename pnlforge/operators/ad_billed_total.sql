-- Debits paid from balance or account per seller and business day at +03:00.
SELECT tenant, CAST(updTime + INTERVAL 3 HOUR AS DATE) AS business_day,
       CAST(sum(coalesce(updSum, 0)) AS DECIMAL(38, 4)) AS billed, count(*) AS documents
FROM (SELECT DISTINCT ON (updNum) * FROM ad_debits)
WHERE paymentType IN ('Баланс', 'Счёт')
GROUP BY ALL
