WITH pages AS (
    SELECT DISTINCT ON (page_id) page_id, posting_id, body FROM landed_pages
    WHERE source = 'wanted' AND kind = 'detail' AND status = 200 AND coalesce(body, '') <> '' AND json_valid(body)
),
codes AS (SELECT page_id, posting_id, body ->> '$.data.job.employment_type' AS code FROM pages)
SELECT c.page_id, c.posting_id, c.code,
    coalesce((SELECT arg_min(label, term_order) FROM rule_terms r WHERE r.rule_set = 'employment_code' AND r.term = c.code AND r.label IS NOT NULL), '미공개') AS employment_type
FROM codes c
