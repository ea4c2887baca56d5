WITH lines AS (
    SELECT DISTINCT ON (export_row) export_row, run_date, file_source, deadline, trim(deadline) AS x
    FROM source_exports
),
parts AS (
    SELECT *,
        regexp_extract(x, '~(\d+)\.(\d+)', 1) AS dm, regexp_extract(x, '~(\d+)\.(\d+)', 2) AS dd,
        regexp_extract(x, '~\s*(\d+)/(\d+)', 1) AS sm, regexp_extract(x, '~\s*(\d+)/(\d+)', 2) AS sd,
        regexp_extract(x, '~(\d+)/(\d+)', 1) AS jm, regexp_extract(x, '~(\d+)/(\d+)', 2) AS jd
    FROM lines
)
SELECT export_row,
    CASE file_source
        WHEN 'saramin' THEN CASE
            WHEN x IS NULL OR x IN ('', '상시채용', '채용시', '상시') THEN '상시채용'
            WHEN contains(x, '오늘') THEN strftime(run_date, '%Y-%m-%d')
            WHEN contains(x, '내일') THEN strftime(run_date + 1, '%Y-%m-%d')
            WHEN regexp_matches(x, 'D-(\d+)') THEN strftime(run_date + CAST(regexp_extract(x, 'D-(\d+)', 1) AS INTEGER), '%Y-%m-%d')
            WHEN regexp_matches(x, '~(\d+)\.(\d+)') THEN printf('%04d-%02d-%02d',
                year(run_date) + CASE WHEN CAST(dm AS BIGINT) < month(run_date) THEN 1 ELSE 0 END, CAST(dm AS BIGINT), CAST(dd AS BIGINT))
            WHEN regexp_matches(x, '~\s*(\d+)/(\d+)') THEN printf('%04d-%02d-%02d',
                year(run_date) + CASE WHEN CAST(sm AS BIGINT) < month(run_date) THEN 1 ELSE 0 END, CAST(sm AS BIGINT), CAST(sd AS BIGINT))
            ELSE x END
        WHEN 'jobkorea' THEN CASE
            WHEN x IS NULL OR x IN ('', '상시채용', '채용시', '상시') THEN '상시채용'
            WHEN regexp_matches(x, '~(\d+)/(\d+)') THEN printf('%04d-%02d-%02d',
                year(run_date) + CASE WHEN CAST(jm AS BIGINT) < month(run_date) THEN 1 ELSE 0 END, CAST(jm AS BIGINT), CAST(jd AS BIGINT))
            ELSE x END
        ELSE deadline
    END AS deadline
FROM parts
