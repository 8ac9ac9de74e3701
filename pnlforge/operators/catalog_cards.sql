-- Distinct cards per seller with the number of pages they occur on.
SELECT tenant, c.nmID AS sku, c.subjectName AS subject, count(DISTINCT page_id) AS pages
FROM (SELECT tenant, page_id, unnest(cards) AS c FROM card_pages)
WHERE c.nmID IS NOT NULL
GROUP BY tenant, c.nmID, c.subjectName
