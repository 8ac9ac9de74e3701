-- One zero row per loadable seller-day and catalogue card of that seller.
SELECT l.tenant, l.load_day, c.sku, c.subject, l.load_day AS report_date, 'RUB' AS currency
FROM {{loadable_days}} l JOIN {{catalog_cards}} c ON l.tenant = c.tenant
