-- Cards occurring more than once in a seller's pages.
WITH e AS (SELECT tenant, page_id, unnest(cards) AS c FROM card_pages)
SELECT tenant, c.nmID AS sku, count(*) AS occurrences, count(DISTINCT page_id) AS pages,
       count(DISTINCT c.subjectName) AS subjects
FROM e WHERE c.nmID IS NOT NULL GROUP BY tenant, c.nmID HAVING count(*) > 1
