WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM landed_pages
    WHERE status = 200 AND coalesce(body, '') <> '' AND json_valid(body)
),
wanted AS (
    SELECT page_id, 1 AS position, 'wanted' AS style,
        coalesce(CAST(TRY_CAST(body ->> '$.data.job.annual_from' AS BIGINT) AS VARCHAR), '') AS experience
    FROM pages WHERE source = 'wanted' AND kind = 'detail'
),
items AS (
    SELECT page_id, CAST(i AS INTEGER) AS position, json_extract(body, '$.data[' || (i - 1) || ']') AS item
    FROM pages, range(1, CAST(coalesce(json_array_length(body, '$.data'), 0) AS BIGINT) + 1) r(i)
    WHERE source = 'remember' AND kind = 'list'
),
bounds AS (
    SELECT page_id, position, TRY_CAST(item ->> 'min_experience' AS BIGINT) AS lo, TRY_CAST(item ->> 'max_experience' AS BIGINT) AS hi
    FROM items
)
SELECT page_id, CAST(position AS INTEGER) AS position, style, experience FROM wanted
UNION ALL
SELECT page_id, position, 'remember',
    CASE WHEN lo IS NULL THEN '' WHEN lo = 0 THEN '신입' WHEN hi IS NOT NULL THEN lo || '~' || hi || '년' ELSE lo || '년 이상' END
FROM bounds
