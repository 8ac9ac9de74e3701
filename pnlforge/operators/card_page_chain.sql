-- Pages, cards, repeats and completeness per seller.
WITH p AS (
    SELECT tenant, page_id, greatest(coalesce(len(cards), 0), 0) AS entries,
           cursor.updatedAt AS upd_at, cursor.nmID AS csku
    FROM card_pages
),
stats AS (
    SELECT tenant, count(*) AS pages, CAST(sum(entries) AS BIGINT) AS cards,
           CAST(sum(CASE WHEN entries < 100 THEN 1 ELSE 0 END) AS BIGINT) AS short_pages,
           arg_max(csku, struct_pack(a := upd_at, b := page_id)) FILTER (WHERE csku IS NOT NULL) AS last_cursor_sku
    FROM p GROUP BY tenant
),
e AS (SELECT tenant, unnest(cards) AS c FROM card_pages),
pairs AS (SELECT tenant, count(*) AS n FROM (SELECT DISTINCT tenant, c.nmID, c.subjectName FROM e) GROUP BY tenant),
skus AS (SELECT tenant, count(DISTINCT c.nmID) AS n FROM e GROUP BY tenant)
SELECT s.tenant, s.pages, s.cards, coalesce(k.n, 0) AS distinct_skus,
       s.cards - coalesce(pr.n, 0) AS repeated_cards, s.short_pages, s.short_pages >= 1 AS complete,
       s.last_cursor_sku
FROM stats s LEFT JOIN pairs pr ON s.tenant = pr.tenant LEFT JOIN skus k ON s.tenant = k.tenant
