WITH {{curation}},
groups AS (
    SELECT run_date, company, title,
        list(DISTINCT source_rank ORDER BY source_rank) AS ranks,
        list(DISTINCT url ORDER BY url) AS urls
    FROM conformed GROUP BY 1, 2, 3
)
SELECT run_date, company, title, CAST(len(ranks) AS INTEGER) AS boards,
    list_transform(ranks, lambda r: CASE r WHEN 1 THEN '원티드' WHEN 2 THEN '사람인' WHEN 3 THEN '잡코리아' ELSE '리멤버' END) AS sources,
    urls
FROM groups WHERE len(ranks) >= 2
