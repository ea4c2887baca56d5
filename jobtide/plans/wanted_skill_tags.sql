WITH pages AS (
    SELECT DISTINCT ON (page_id) page_id, posting_id, json_extract(body, '$.data.job') AS job FROM landed_pages
    WHERE source = 'wanted' AND kind = 'detail' AND status = 200 AND coalesce(body, '') <> '' AND json_valid(body)
),
tagged AS (
    SELECT page_id, posting_id, job,
        coalesce(json_extract_string(job, '$.skill_tags[*].title'), CAST([] AS VARCHAR[])) AS tags
    FROM pages
),
found AS (
    SELECT t.page_id, list(r.term ORDER BY r.term_order) AS hits
    FROM tagged t JOIN rule_terms r
        ON r.rule_set = 'skill_wanted' AND contains(lower(coalesce(t.job ->> '$.detail.requirements', '')), lower(r.term))
    GROUP BY 1
)
SELECT t.page_id, t.posting_id, len(t.tags) > 0 AS from_tags,
    CASE WHEN len(t.tags) > 0 THEN t.tags ELSE coalesce(f.hits, CAST([] AS VARCHAR[])) END AS skills
FROM tagged t LEFT JOIN found f USING (page_id)
