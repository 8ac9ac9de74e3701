-- Daily profit and loss with storage charged once per SKU-day (on its first row by
-- date, currency and subject) and every null counted as 0 before payout.
WITH params AS (
    SELECT CAST(max(load_day) + 1 AS DATE) AS as_of FROM fetch_log
),
win AS (
    SELECT CAST(as_of - 109 AS DATE) AS first_day, CAST(as_of - 1 AS DATE) AS last_day FROM params
),
ledger_attempts AS (
    SELECT f.tenant, f.load_day, f.http_status, f.error,
           row_number() OVER (PARTITION BY f.tenant, f.load_day
                              ORDER BY f.fetched_at DESC, f.fetch_id DESC) AS rn
    FROM fetch_log f, win
    WHERE f.source = 'ledger' AND f.load_day BETWEEN win.first_day AND win.last_day
      AND f.tenant IN (SELECT tenant FROM seller_rates)
),
outcome AS (
    SELECT tenant, load_day, (http_status IN (200, 204) AND error IS NULL) AS ok
    FROM ledger_attempts WHERE rn = 1
),
stops AS (
    SELECT tenant, min(load_day) AS stop FROM outcome WHERE NOT ok GROUP BY tenant
),
loadable AS (
    SELECT o.tenant, o.load_day FROM outcome o LEFT JOIN stops s ON o.tenant = s.tenant
    WHERE o.ok AND (s.stop IS NULL OR o.load_day < s.stop)
),
lines AS (
    SELECT DISTINCT ON (rrd_id) * FROM ledger_lines
    WHERE (tenant, load_day) IN (SELECT (tenant, load_day) FROM loadable)
),
typed AS (
    SELECT *,
        CASE WHEN regexp_matches(date_from, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN CAST(try_strptime(date_from, '%Y-%m-%d') AS DATE) END AS report_date,
        TRY_CAST(trim(nm_id) AS DECIMAL(38, 18)) AS sku_dec,
        CASE supplier_oper_name
            WHEN 'Продажа' THEN 'sale'
            WHEN 'Возврат' THEN 'return'
            WHEN 'Добровольная компенсация при возврате' THEN 'compensation'
            WHEN 'Логистика' THEN 'logistics'
            ELSE 'other' END AS kind,
        coalesce(quantity, 0) AS q,
        coalesce(retail_price_withdisc_rub, 0) AS price,
        coalesce(retail_amount, 0) AS retail,
        coalesce(ppvz_for_pay, 0) AS pay
    FROM lines
),
facts AS (
    SELECT tenant, load_day, report_date, currency_name AS currency, subject_name AS subject,
        CASE WHEN sku_dec = floor(sku_dec) THEN TRY_CAST(sku_dec AS BIGINT) END AS sku,
        coalesce(return_amount, 0) AS refused_units,
        coalesce(delivery_amount, 0) AS delivered_units,
        CASE kind WHEN 'sale' THEN q WHEN 'return' THEN -q ELSE 0 END AS net_units,
        CASE kind WHEN 'return' THEN q ELSE 0 END AS returned_units,
        CASE kind WHEN 'sale' THEN price * q WHEN 'return' THEN -(price * q) ELSE 0 END AS net_sales,
        CASE kind WHEN 'return' THEN -retail ELSE 0 END AS returns_amount,
        CASE kind WHEN 'sale' THEN retail ELSE 0 END AS gross_realized,
        CASE WHEN kind IN ('sale', 'compensation') THEN pay WHEN kind = 'return' THEN -pay
             ELSE 0 END AS payable,
        CASE kind WHEN 'logistics' THEN coalesce(delivery_rub, 0) ELSE 0 END AS logistics,
        coalesce(penalty, 0) AS penalties,
        coalesce(acceptance, 0) AS acceptance_fee
    FROM typed
),
cards AS (
    SELECT DISTINCT tenant, c.nmID AS sku, c.subjectName AS subject
    FROM (SELECT tenant, unnest(cards) AS c FROM card_pages)
    WHERE c.nmID IS NOT NULL
),
spine AS (
    SELECT l.tenant, l.load_day, l.load_day AS report_date, 'RUB' AS currency, c.subject, c.sku,
        0 AS refused_units, 0 AS delivered_units, 0 AS net_units, 0 AS returned_units,
        0 AS net_sales, 0 AS returns_amount, 0 AS gross_realized, 0 AS payable,
        0 AS logistics, 0 AS penalties, 0 AS acceptance_fee
    FROM loadable l JOIN cards c ON l.tenant = c.tenant
),
summary AS (
    SELECT tenant, load_day, report_date, currency, subject, sku,
        CAST(sum(refused_units) AS BIGINT) AS refused_units,
        CAST(sum(delivered_units) AS BIGINT) AS delivered_units,
        CAST(sum(net_units) AS BIGINT) AS net_units,
        CAST(sum(returned_units) AS BIGINT) AS returned_units,
        CAST(sum(net_sales) AS DECIMAL(38, 4)) AS net_sales,
        CAST(sum(returns_amount) AS DECIMAL(38, 4)) AS returns_amount,
        CAST(sum(gross_realized) AS DECIMAL(38, 4)) AS gross_realized,
        CAST(sum(gross_realized) + sum(returns_amount) AS DECIMAL(38, 4)) AS net_realized,
        CAST(sum(payable) AS DECIMAL(38, 4)) AS payable,
        CAST(sum(logistics) AS DECIMAL(38, 4)) AS logistics,
        CAST(sum(penalties) AS DECIMAL(38, 4)) AS penalties,
        CAST(sum(acceptance_fee) AS DECIMAL(38, 4)) AS acceptance_fee
    FROM (SELECT * FROM facts UNION ALL BY NAME SELECT * FROM spine)
    GROUP BY tenant, load_day, report_date, currency, subject, sku
),
storage AS (
    SELECT tenant, load_day, nmId AS sku, CAST(sum(coalesce(warehousePrice, 0)) AS DECIMAL(38, 4)) AS storage_fee
    FROM (SELECT DISTINCT * FROM storage_charges)
    WHERE (tenant, load_day) IN (SELECT (tenant, load_day) FROM loadable)
    GROUP BY tenant, load_day, nmId
),
debited AS (
    SELECT DISTINCT tenant, load_day, advertId FROM ad_debits
),
apps AS (
    SELECT s.tenant, s.load_day, unnest(s.days[1].apps) AS app
    FROM ad_stats s SEMI JOIN debited d
      ON s.tenant = d.tenant AND s.load_day = d.load_day AND s.advertId = d.advertId
),
entries AS (
    SELECT tenant, load_day, unnest(app.nms) AS nm FROM apps
),
ad_totals AS (
    SELECT tenant, load_day, sum(coalesce(nm.sum, 0)) AS ad_total FROM entries GROUP BY tenant, load_day
),
days AS (
    SELECT l.tenant, l.load_day, CAST(r.tax_rate AS DOUBLE) AS tax_rate,
        coalesce(a.ad_total, 0) AS ad_total, coalesce(d.day_sales, 0) AS day_sales
    FROM loadable l
    JOIN seller_rates r ON l.tenant = r.tenant
    LEFT JOIN ad_totals a ON l.tenant = a.tenant AND l.load_day = a.load_day
    LEFT JOIN (SELECT tenant, load_day, sum(net_sales) AS day_sales FROM summary GROUP BY tenant, load_day) d
      ON l.tenant = d.tenant AND l.load_day = d.load_day
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tenant, load_day, sku
        ORDER BY report_date ASC NULLS FIRST, currency ASC NULLS FIRST, subject ASC NULLS FIRST) AS rn
    FROM summary
),
joined AS (
    SELECT coalesce(r.tenant, s.tenant) AS tenant, coalesce(r.load_day, s.load_day) AS load_day,
        CASE WHEN r.tenant IS NULL THEN s.load_day ELSE r.report_date END AS report_date,
        r.currency, r.subject, coalesce(r.sku, s.sku) AS sku,
        r.refused_units, r.delivered_units, r.net_units, r.returned_units, r.net_sales,
        r.returns_amount, r.gross_realized, r.net_realized, r.payable, r.logistics,
        r.penalties, r.acceptance_fee,
        CASE WHEN r.tenant IS NULL OR r.rn = 1 THEN coalesce(s.storage_fee, 0) ELSE 0 END AS storage_fee
    FROM ranked r FULL JOIN storage s
      ON r.tenant = s.tenant AND r.load_day = s.load_day AND r.sku IS NOT DISTINCT FROM s.sku
),
with_ads AS (
    SELECT j.*, d.tax_rate, d.ad_total, d.day_sales,
        (d.ad_total <> 0 AND d.day_sales <= 0) AS unallocated,
        CASE WHEN d.ad_total = 0 THEN 0.0
             WHEN d.day_sales > 0
                 THEN CAST(j.net_sales AS DOUBLE) * (CAST(d.ad_total AS DOUBLE) / CAST(d.day_sales AS DOUBLE))
             ELSE 0.0 END AS ad_cost
    FROM joined j JOIN days d ON j.tenant = d.tenant AND j.load_day = d.load_day
    UNION ALL BY NAME
    SELECT d.tenant, d.load_day, d.load_day AS report_date, 'RUB' AS currency,
        NULL AS subject, NULL AS sku,
        0 AS refused_units, 0 AS delivered_units, 0 AS net_units, 0 AS returned_units,
        0 AS net_sales, 0 AS returns_amount, 0 AS gross_realized, 0 AS net_realized, 0 AS payable,
        0 AS logistics, 0 AS penalties, 0 AS acceptance_fee, 0 AS storage_fee,
        d.tax_rate, d.ad_total, d.day_sales, TRUE AS unallocated,
        CAST(d.ad_total AS DOUBLE) AS ad_cost
    FROM days d WHERE d.ad_total <> 0 AND d.day_sales <= 0
),
paid AS (
    SELECT w.*,
        CASE WHEN TRUE THEN
            coalesce(CAST(payable AS DOUBLE), 0) - coalesce(CAST(logistics AS DOUBLE), 0)
            - coalesce(CAST(penalties AS DOUBLE), 0) - coalesce(CAST(storage_fee AS DOUBLE), 0)
            - coalesce(ad_cost, 0) - coalesce(CAST(acceptance_fee AS DOUBLE), 0)
        ELSE coalesce(CAST(payable AS DOUBLE) - CAST(logistics AS DOUBLE) - CAST(penalties AS DOUBLE)
            - CAST(storage_fee AS DOUBLE) - ad_cost - CAST(acceptance_fee AS DOUBLE), 0) END AS payout,
        coalesce(CAST(net_realized AS DOUBLE) * tax_rate, 0) AS tax,
        coalesce(CAST(net_realized AS DOUBLE) * 0.05, 0) AS vat,
        coalesce(c.unit_cost, 0) AS unit_cost
    FROM with_ads w
    LEFT JOIN (
        SELECT tenant, nm_id AS sku, CAST(sum(cost_rub) AS DOUBLE) / count(cost_rub) AS unit_cost
        FROM (SELECT DISTINCT ON (tenant, row_no) * FROM cost_sheet)
        WHERE nm_id IS NOT NULL GROUP BY tenant, nm_id
    ) c ON w.tenant = c.tenant AND w.sku = c.sku
)
SELECT tenant, load_day, coalesce(report_date, load_day) AS report_date, currency, subject, sku,
    CAST(coalesce(refused_units, 0) AS BIGINT) AS refused_units,
    CAST(coalesce(delivered_units, 0) AS BIGINT) AS delivered_units,
    CAST(coalesce(net_units, 0) AS BIGINT) AS net_units,
    CAST(coalesce(returned_units, 0) AS BIGINT) AS returned_units,
    CAST(coalesce(net_sales, 0) AS DECIMAL(38, 4)) AS net_sales,
    CAST(coalesce(returns_amount, 0) AS DECIMAL(38, 4)) AS returns_amount,
    CAST(coalesce(gross_realized, 0) AS DECIMAL(38, 4)) AS gross_realized,
    CAST(coalesce(net_realized, 0) AS DECIMAL(38, 4)) AS net_realized,
    CAST(coalesce(payable, 0) AS DECIMAL(38, 4)) AS payable,
    CAST(coalesce(logistics, 0) AS DECIMAL(38, 4)) AS logistics,
    CAST(coalesce(penalties, 0) AS DECIMAL(38, 4)) AS penalties,
    CAST(coalesce(acceptance_fee, 0) AS DECIMAL(38, 4)) AS acceptance_fee,
    CAST(coalesce(storage_fee, 0) AS DECIMAL(38, 4)) AS storage_fee,
    coalesce(ad_cost, 0) AS ad_cost,
    payout, tax, vat, unit_cost,
    coalesce(unit_cost * CAST(net_units AS DOUBLE), 0) AS cogs,
    payout - coalesce(unit_cost * CAST(net_units AS DOUBLE), 0) - tax AS profit_before_vat,
    payout - coalesce(unit_cost * CAST(net_units AS DOUBLE), 0) - tax - vat AS profit_after_vat,
    CAST(coalesce(net_sales - payable, 0) AS DECIMAL(38, 4)) AS commission
FROM paid
