-- The last 14 dates' sales, scaled by the share that is usually in at their age.
WITH days AS (SELECT * FROM {{loadable_days}}),
spans AS (SELECT tenant, min(load_day) AS oldest, max(load_day) AS newest FROM days GROUP BY tenant),
lines AS (SELECT f.tenant, f.report_date, f.net_sales, date_diff('day', f.report_date, f.load_day) AS delay,
                 date_diff('day', f.report_date, s.newest) AS age, s.oldest
          FROM {{ledger_facts}} f SEMI JOIN days d ON d.tenant = f.tenant AND d.load_day = f.load_day JOIN spans s ON s.tenant = f.tenant
          WHERE f.report_date IS NOT NULL),
fresh AS (SELECT tenant, report_date, age, CAST(sum(net_sales) AS DECIMAL(38, 4)) AS settled_sales
          FROM lines WHERE age BETWEEN 0 AND 13 GROUP BY ALL),
shares AS (SELECT f.tenant, f.report_date, sum(c.net_sales) FILTER (c.delay <= f.age) AS in_time, sum(c.net_sales) AS total
           FROM fresh f JOIN lines c ON c.tenant = f.tenant AND c.age >= 14 AND c.report_date >= c.oldest GROUP BY ALL),
s AS (SELECT *, CASE WHEN in_time > 0 AND total > 0 THEN CAST(in_time AS DOUBLE) / CAST(total AS DOUBLE) END AS share FROM shares)
SELECT f.tenant, f.report_date, CAST(f.age AS INT) AS age, f.settled_sales, s.share, CAST(f.settled_sales AS DOUBLE) / s.share AS expected_sales
FROM fresh f LEFT JOIN s ON s.tenant = f.tenant AND s.report_date = f.report_date
