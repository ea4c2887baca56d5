WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM landed_pages
    WHERE source = 'jobkorea' AND kind = 'detail' AND status = 200 AND coalesce(body, '') <> ''
),
frames AS (SELECT page_id, posting_id, regexp_extract_all(body, '<iframe\s[^>]*src="([^"]*)"', 1) AS srcs FROM pages),
refs AS (
    SELECT page_id, posting_id, CAST(generate_subscripts(srcs, 1) AS INTEGER) AS position,
        replace(replace(replace(replace(unnest(srcs), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS src
    FROM frames
)
SELECT page_id, posting_id, position,
    CASE WHEN starts_with(src, '/') THEN 'https://www.jkcareer.example' || src ELSE src END AS link
FROM refs
