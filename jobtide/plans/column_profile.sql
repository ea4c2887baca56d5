WITH d AS (SELECT DISTINCT ON (export_row) * FROM source_exports),
n AS (SELECT count(*) AS rows FROM d),
cols AS (
    SELECT * FROM (VALUES
        (1, 'export_row'), (2, 'run_date'), (3, 'file_source'), (4, 'line_no'), (5, 'source'), (6, 'keyword'), (7, 'job_label'),
        (8, 'company'), (9, 'title'), (10, 'industry'), (11, 'location'), (12, 'experience'), (13, 'employment_type'),
        (14, 'salary'), (15, 'skills'), (16, 'deadline'), (17, 'url'), (18, 'description'), (19, 'crawled_at'), (20, 'loaded_at')
    ) t(pos, column_name)
),
cells AS (
    SELECT 'export_row' AS c, CAST(export_row AS VARCHAR) AS v, false AS txt FROM d UNION ALL
    SELECT 'run_date', CAST(run_date AS VARCHAR), false FROM d UNION ALL
    SELECT 'file_source', file_source, true FROM d UNION ALL
    SELECT 'line_no', CAST(line_no AS VARCHAR), false FROM d UNION ALL
    SELECT 'source', source, true FROM d UNION ALL
    SELECT 'keyword', keyword, true FROM d UNION ALL
    SELECT 'job_label', job_label, true FROM d UNION ALL
    SELECT 'company', company, true FROM d UNION ALL
    SELECT 'title', title, true FROM d UNION ALL
    SELECT 'industry', industry, true FROM d UNION ALL
    SELECT 'location', location, true FROM d UNION ALL
    SELECT 'experience', experience, true FROM d UNION ALL
    SELECT 'employment_type', employment_type, true FROM d UNION ALL
    SELECT 'salary', salary, true FROM d UNION ALL
    SELECT 'skills', skills, true FROM d UNION ALL
    SELECT 'deadline', deadline, true FROM d UNION ALL
    SELECT 'url', url, true FROM d UNION ALL
    SELECT 'description', description, true FROM d UNION ALL
    SELECT 'crawled_at', crawled_at, true FROM d UNION ALL
    SELECT 'loaded_at', CAST(loaded_at AS VARCHAR), false FROM d
),
stats AS (
    SELECT c, count(v) AS non_null,
        count(*) FILTER (WHERE v IS NOT NULL AND (NOT txt OR regexp_replace(v, '^\s+|\s+$', '', 'g') <> '')) AS non_blank,
        count(DISTINCT v) AS distinct_values
    FROM cells GROUP BY c
)
SELECT cols.column_name, n.rows, s.non_null, s.non_blank, s.distinct_values
FROM cols JOIN stats s ON s.c = cols.column_name, n
