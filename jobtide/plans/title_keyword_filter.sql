WITH lines AS (SELECT DISTINCT ON (export_row) export_row, file_source, lower(coalesce(title, '')) AS l FROM source_exports),
flags AS (
    SELECT export_row, file_source,
        EXISTS (SELECT 1 FROM rule_terms r WHERE r.rule_set = 'title_exclude' AND contains(l, lower(r.term))) AS excluded,
        EXISTS (SELECT 1 FROM rule_terms r WHERE r.rule_set = 'title_require' AND contains(l, lower(r.term))) AS required
    FROM lines
)
SELECT export_row, excluded, required, (NOT excluded AND (file_source <> 'saramin' OR required)) AS kept FROM flags
