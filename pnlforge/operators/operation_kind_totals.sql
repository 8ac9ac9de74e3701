-- Lines and landed amounts per seller, day and operation kind.
WITH l AS (
    SELECT *, CASE supplier_oper_name
            WHEN 'Продажа' THEN 'sale' WHEN 'Возврат' THEN 'return'
            WHEN 'Добровольная компенсация при возврате' THEN 'compensation'
            WHEN 'Логистика' THEN 'logistics' ELSE 'other' END AS kind
    FROM (SELECT DISTINCT ON (rrd_id) * FROM ledger_lines)
)
SELECT tenant, load_day, kind, count(*) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(retail_amount), 0) AS DECIMAL(38, 4)) AS retail_amount,
       CAST(coalesce(sum(ppvz_for_pay), 0) AS DECIMAL(38, 4)) AS ppvz_for_pay,
       CAST(coalesce(sum(delivery_rub), 0) AS DECIMAL(38, 4)) AS delivery_rub,
       CAST(coalesce(sum(penalty), 0) AS DECIMAL(38, 4)) AS penalty,
       count(DISTINCT supplier_oper_name) + max(CASE WHEN supplier_oper_name IS NULL THEN 1 ELSE 0 END)
           AS other_names
FROM l GROUP BY tenant, load_day, kind
