-- Sold units by size per seller and subject.
WITH l AS (SELECT DISTINCT ON (rrd_id) * FROM ledger_lines),
g AS (SELECT tenant, subject_name AS subject, ts_name AS size, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
      FROM l WHERE supplier_oper_name = 'Продажа' GROUP BY ALL)
SELECT *, CASE WHEN sum(units) OVER (PARTITION BY tenant, subject) <> 0
               THEN units / sum(units) OVER (PARTITION BY tenant, subject) END AS share
FROM g
