-- Typed settlement line facts, one row per distinct rrd_id.
WITH lines AS (
    SELECT DISTINCT ON (rrd_id) * FROM ledger_lines
),
typed AS (
    SELECT *,
        TRY_CAST(trim(nm_id) AS DECIMAL(38, 18)) AS sku_dec,
        CASE supplier_oper_name
            WHEN 'Продажа' THEN 'sale'
            WHEN 'Возврат' THEN 'return'
            WHEN 'Добровольная компенсация при возврате' THEN 'compensation'
            WHEN 'Логистика' THEN 'logistics'
            ELSE 'other' END AS kind,
        coalesce(quantity, 0) AS q,
        CAST(coalesce(retail_price_withdisc_rub, 0) AS DECIMAL(38, 4)) AS price,
        CAST(coalesce(retail_amount, 0) AS DECIMAL(38, 4)) AS retail,
        CAST(coalesce(ppvz_for_pay, 0) AS DECIMAL(38, 4)) AS pay
    FROM lines
)
SELECT rrd_id, tenant, load_day,
    CASE WHEN regexp_matches(date_from, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(date_from, '%Y-%m-%d') AS DATE) END AS report_date,
    currency_name AS currency, subject_name AS subject,
    CASE WHEN sku_dec = floor(sku_dec) THEN TRY_CAST(sku_dec AS BIGINT) END AS sku,
    kind,
    CAST(coalesce(return_amount, 0) AS BIGINT) AS refused_units,
    CAST(coalesce(delivery_amount, 0) AS BIGINT) AS delivered_units,
    CAST(CASE kind WHEN 'sale' THEN q WHEN 'return' THEN -q ELSE 0 END AS BIGINT) AS net_units,
    CAST(CASE kind WHEN 'return' THEN q ELSE 0 END AS BIGINT) AS returned_units,
    CAST(CASE kind WHEN 'sale' THEN price * q WHEN 'return' THEN -(price * q) ELSE 0 END
         AS DECIMAL(38, 4)) AS net_sales,
    CAST(CASE kind WHEN 'return' THEN -retail ELSE 0 END AS DECIMAL(38, 4)) AS returns_amount,
    CAST(CASE kind WHEN 'sale' THEN retail ELSE 0 END AS DECIMAL(38, 4)) AS gross_realized,
    CAST(CASE WHEN kind IN ('sale', 'compensation') THEN pay WHEN kind = 'return' THEN -pay
              ELSE 0 END AS DECIMAL(38, 4)) AS payable,
    CAST(CASE kind WHEN 'logistics' THEN coalesce(delivery_rub, 0) ELSE 0 END AS DECIMAL(38, 4))
        AS logistics,
    CAST(coalesce(penalty, 0) AS DECIMAL(38, 4)) AS penalties,
    CAST(coalesce(acceptance, 0) AS DECIMAL(38, 4)) AS acceptance_fee
FROM typed
