WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM landed_pages
    WHERE source = 'remember' AND kind = 'list' AND status = 200 AND coalesce(body, '') <> '' AND json_valid(body)
),
items AS (
    SELECT page_id, run_date, keyword, keyword_rank, page, CAST(i AS INTEGER) AS position,
        json_extract(body, '$.data[' || (i - 1) || ']') AS item
    FROM pages, range(1, CAST(coalesce(json_array_length(body, '$.data'), 0) AS BIGINT) + 1) r(i)
),
flat AS (
    SELECT *, coalesce(item ->> 'title', '') AS title,
        concat_ws(' ', nullif(item ->> 'job_description', ''), nullif(item ->> 'qualifications', ''),
            nullif(item ->> 'preferred_qualifications', '')) AS d
    FROM items
),
unexcluded AS (
    SELECT * FROM flat f
    WHERE NOT EXISTS (SELECT 1 FROM rule_terms r WHERE r.rule_set = 'title_exclude' AND contains(lower(f.title), lower(r.term)))
),
skilled AS (
    SELECT u.page_id, u.position, string_agg(r.term, ', ' ORDER BY r.term_order) AS skills
    FROM unexcluded u JOIN rule_terms r ON r.rule_set = 'skill' AND contains(lower(u.d), lower(r.term))
    GROUP BY 1, 2
),
kept AS (
    SELECT u.*, s.skills, 'https://career.rmbapp.example/job/postings/' || (u.item ->> 'id') AS url
    FROM unexcluded u JOIN skilled s USING (page_id, position)
    QUALIFY row_number() OVER (PARTITION BY u.run_date, url ORDER BY u.keyword_rank, u.page, u.position, u.page_id) = 1
),
fields AS (
    SELECT *,
        json_extract(item, '$.addresses[0]') AS addr,
        json_extract(item, '$.job_categories[0]') AS cat,
        TRY_CAST(item ->> 'min_experience' AS BIGINT) AS lo, TRY_CAST(item ->> 'max_experience' AS BIGINT) AS hi,
        nullif(TRY_CAST(item ->> 'min_salary' AS BIGINT), 0) AS sa, nullif(TRY_CAST(item ->> 'max_salary' AS BIGINT), 0) AS sb
    FROM kept
)
SELECT run_date, url, keyword,
    CASE WHEN coalesce(cat ->> 'level2', '') <> '' THEN cat ->> 'level2' ELSE coalesce(cat ->> 'level1', '') END AS job_label,
    title,
    coalesce(item ->> '$.organization.name', '') AS company,
    array_to_string(coalesce(json_extract_string(item, '$.industries[*].name'), CAST([] AS VARCHAR[])), ', ') AS industry,
    CASE WHEN addr IS NULL THEN '' ELSE trim(coalesce(addr ->> 'address_level1', '') || ' ' || coalesce(addr ->> 'address_level2', '')) END AS location,
    skills,
    CASE WHEN lo IS NULL THEN '' WHEN lo = 0 THEN '신입' WHEN hi IS NOT NULL THEN lo || '~' || hi || '년' ELSE lo || '년 이상' END AS experience,
    CASE WHEN sa IS NOT NULL AND sb IS NOT NULL THEN sa || '~' || sb || '만원' WHEN sa IS NOT NULL THEN sa || '만원 이상' ELSE '' END AS salary,
    coalesce(substr(item ->> 'ends_at', 1, 10), '상시채용') AS deadline,
    substr(d, 1, 2000) AS description
FROM fields
