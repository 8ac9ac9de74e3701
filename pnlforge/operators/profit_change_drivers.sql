-- The change of each seller's monthly profit, split by what its products did.
WITH m AS (SELECT tenant, sku, CAST(date_trunc('month', load_day) AS DATE) AS month, sum(net_units) AS u,
                  sum(profit_after_vat) AS p
           FROM {{daily_pnl}} GROUP BY ALL),
months AS (SELECT DISTINCT tenant, month FROM m),
later AS (SELECT a.tenant, a.month, b.month AS earlier FROM months a JOIN months b
          ON a.tenant = b.tenant AND b.month = a.month - INTERVAL 1 MONTH),
skus AS (SELECT DISTINCT l.tenant, l.month, l.earlier, m.sku FROM later l JOIN m
         ON m.tenant = l.tenant AND m.month IN (l.month, l.earlier)),
c AS (SELECT s.tenant, s.month, coalesce(n.u, 0) AS u1, coalesce(n.p, 0) AS p1, coalesce(o.u, 0) AS u0, coalesce(o.p, 0) AS p0
      FROM skus s
      LEFT JOIN m n ON n.tenant = s.tenant AND n.month = s.month AND n.sku IS NOT DISTINCT FROM s.sku
      LEFT JOIN m o ON o.tenant = s.tenant AND o.month = s.earlier AND o.sku IS NOT DISTINCT FROM s.sku)
SELECT tenant, month, sum(p1 - p0) AS profit_change,
       coalesce(sum((u1 - u0) * p0 / u0) FILTER (WHERE u1 > 0 AND u0 > 0), 0) AS volume_effect,
       coalesce(sum(p1 - p0 - (u1 - u0) * p0 / u0) FILTER (WHERE u1 > 0 AND u0 > 0), 0) AS margin_effect,
       coalesce(sum(p1 - p0) FILTER (WHERE u1 > 0 AND u0 <= 0), 0) AS started_effect,
       coalesce(sum(p1 - p0) FILTER (WHERE u1 <= 0 AND u0 > 0), 0) AS stopped_effect,
       coalesce(sum(p1 - p0) FILTER (WHERE u1 <= 0 AND u0 <= 0), 0) AS other_effect
FROM c GROUP BY tenant, month
