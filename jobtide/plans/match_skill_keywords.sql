WITH lines AS (
    SELECT DISTINCT ON (export_row) export_row, lower(coalesce(description, '') || ' ' || coalesce(title, '')) AS t
    FROM source_exports
),
hits AS (
    SELECT l.export_row, list(r.term ORDER BY r.term_order) AS matched
    FROM lines l JOIN rule_terms r ON r.rule_set = 'skill' AND contains(l.t, lower(r.term))
    GROUP BY 1
)
SELECT l.export_row, coalesce(h.matched, []) AS matched, CAST(len(coalesce(h.matched, [])) AS INTEGER) AS n_matched
FROM lines l LEFT JOIN hits h USING (export_row)
