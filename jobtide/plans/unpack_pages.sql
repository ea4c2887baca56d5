WITH pages AS (SELECT DISTINCT ON (page_id) * FROM landed_pages WHERE kind = 'list'),
checked AS (
    SELECT *,
        status = 200 AND coalesce(body, '') <> '' AND (source = 'jobkorea' OR coalesce(json_valid(body), false)) AS valid
    FROM pages
)
SELECT page_id, run_date, source, keyword, page, valid,
    CAST(CASE
        WHEN NOT valid THEN 0
        WHEN source IN ('wanted', 'remember') THEN coalesce(json_array_length(body, '$.data'), 0)
        WHEN source = 'saramin' THEN len(regexp_extract_all(body ->> 'innerHTML', '<[^>]*class="[^"]*\bitem_recruit\b[^"]*"[^>]*>'))
        ELSE len(list_distinct(list_filter(
            regexp_extract_all(body, '<a\s[^>]*href="[^"]*/Recruit/GI_Read/([^"?]*)', 1),
            lambda x: regexp_full_match(x, '[0-9]+'))))
    END AS INTEGER) AS items,
    CASE WHEN valid AND source = 'wanted' THEN coalesce(json_type(body, '$.links.next') <> 'NULL', false) END AS has_next,
    CASE
        WHEN valid AND source = 'saramin' THEN TRY_CAST(replace(body ->> 'count', ',', '') AS BIGINT)
        WHEN valid AND source = 'remember' THEN TRY_CAST(body ->> '$.meta.total_count' AS BIGINT)
    END AS total_count
FROM checked
