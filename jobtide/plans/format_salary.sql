WITH pages AS (
    SELECT DISTINCT ON (page_id) page_id, body FROM landed_pages
    WHERE source = 'remember' AND kind = 'list' AND status = 200 AND coalesce(body, '') <> '' AND json_valid(body)
),
items AS (
    SELECT page_id, CAST(i AS INTEGER) AS position, json_extract(body, '$.data[' || (i - 1) || ']') AS item
    FROM pages, range(1, CAST(coalesce(json_array_length(body, '$.data'), 0) AS BIGINT) + 1) r(i)
),
vals AS (
    SELECT page_id, position, CAST(item ->> 'id' AS VARCHAR) AS posting_id,
        nullif(TRY_CAST(item ->> 'min_salary' AS BIGINT), 0) AS a, nullif(TRY_CAST(item ->> 'max_salary' AS BIGINT), 0) AS b
    FROM items
)
SELECT page_id, position, posting_id,
    CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN a || '~' || b || '만원' WHEN a IS NOT NULL THEN a || '만원 이상' ELSE '' END AS salary
FROM vals
