WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM landed_pages
    WHERE source = 'wanted' AND status = 200 AND coalesce(body, '') <> '' AND json_valid(body)
),
items AS (
    SELECT page_id, run_date, keyword, keyword_rank, page, fetched_at, CAST(i AS INTEGER) AS position,
        json_extract(body, '$.data[' || (i - 1) || ']') AS item
    FROM pages, range(1, CAST(coalesce(json_array_length(body, '$.data'), 0) AS BIGINT) + 1) r(i)
    WHERE kind = 'list'
),
unexcluded AS (
    SELECT *, item ->> 'id' AS pid FROM items i
    WHERE NOT EXISTS (
        SELECT 1 FROM rule_terms r WHERE r.rule_set = 'title_exclude' AND contains(lower(coalesce(i.item ->> 'position', '')), lower(r.term))
    )
),
kept AS (
    SELECT *, 'https://www.wdjobs.example/wd/' || pid AS url FROM unexcluded
    QUALIFY row_number() OVER (PARTITION BY run_date, url ORDER BY keyword_rank, page, position, page_id) = 1
),
details AS (
    SELECT run_date, posting_id, arg_min(json_extract(body, '$.data.job'), page_id) AS job
    FROM pages WHERE kind = 'detail' GROUP BY 1, 2
),
joined AS (
    SELECT k.*, d.job,
        CASE WHEN json_type(d.job, '$.address') IS NOT NULL AND json_type(d.job, '$.address') <> 'NULL'
            THEN json_extract(d.job, '$.address') ELSE json_extract(k.item, '$.address') END AS addr
    FROM kept k LEFT JOIN details d ON d.run_date = k.run_date AND d.posting_id = k.pid
),
wanted_found AS (
    SELECT j.page_id, j.position, string_agg(r.term, ', ' ORDER BY r.term_order) AS found
    FROM joined j JOIN rule_terms r
        ON r.rule_set = 'skill_wanted' AND contains(lower(coalesce(j.job ->> '$.detail.requirements', '')), lower(r.term))
    GROUP BY 1, 2
)
SELECT j.run_date, j.url, j.keyword AS job_label, coalesce(j.item ->> 'position', '') AS title,
    coalesce(j.item ->> '$.company.name', '') AS company,
    coalesce(j.job ->> '$.company.industry_name', '') AS industry,
    coalesce(j.addr ->> 'location', '') || CASE WHEN coalesce(j.addr ->> 'district', '') <> '' THEN ' ' || (j.addr ->> 'district') ELSE '' END AS location,
    CASE WHEN len(coalesce(json_extract_string(j.job, '$.skill_tags[*].title'), CAST([] AS VARCHAR[]))) > 0
        THEN array_to_string(json_extract_string(j.job, '$.skill_tags[*].title'), ', ') ELSE coalesce(w.found, '') END AS skills,
    coalesce(CAST(TRY_CAST(j.job ->> '$.annual_from' AS BIGINT) AS VARCHAR), '') AS experience,
    coalesce((SELECT arg_min(label, term_order) FROM rule_terms r WHERE r.rule_set = 'employment_code' AND r.label IS NOT NULL
        AND r.term = j.job ->> '$.employment_type'), '미공개') AS employment_type,
    '' AS salary,
    coalesce(j.item ->> 'due_time', '상시채용') AS deadline,
    concat_ws(' ', nullif(j.job ->> '$.detail.main_tasks', ''), nullif(j.job ->> '$.detail.requirements', ''),
        nullif(j.job ->> '$.detail.preferred_points', '')) AS description,
    strftime(j.fetched_at, '%Y-%m-%d %H:%M') AS crawled_at
FROM joined j LEFT JOIN wanted_found w USING (page_id, position)
