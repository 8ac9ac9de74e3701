-- One row per distinct line and reason its landed values are unusable.
WITH l AS (SELECT DISTINCT ON (rrd_id) * FROM ledger_lines),
t AS (
    SELECT *, TRY_CAST(trim(nm_id) AS DECIMAL(38, 18)) AS d,
        supplier_oper_name IN ('Продажа', 'Возврат', 'Добровольная компенсация при возврате', 'Логистика')
            AS known
    FROM l
)
SELECT rrd_id, tenant, load_day, 'bad_sku' AS reason, nm_id AS raw_value FROM t
WHERE nm_id IS NOT NULL AND NOT coalesce(d = floor(d) AND TRY_CAST(d AS BIGINT) IS NOT NULL, FALSE)
UNION ALL
SELECT rrd_id, tenant, load_day, 'missing_sku', nm_id FROM t WHERE nm_id IS NULL OR trim(nm_id) = ''
UNION ALL
SELECT rrd_id, tenant, load_day, 'bad_date', date_from FROM t
WHERE date_from IS NULL OR NOT regexp_matches(date_from, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
   OR try_strptime(date_from, '%Y-%m-%d') IS NULL
UNION ALL
SELECT rrd_id, tenant, load_day, 'unknown_operation', supplier_oper_name FROM t WHERE NOT coalesce(known, FALSE)
UNION ALL
SELECT rrd_id, tenant, load_day, 'missing_currency', NULL FROM t WHERE currency_name IS NULL
