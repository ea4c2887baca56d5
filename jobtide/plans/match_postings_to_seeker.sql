WITH {{curation}},
latest AS (
    SELECT *, list_sort(list_distinct(list_filter(list_transform(string_split(lower(skills), ','), lambda s: trim(s)), lambda s: s NOT IN ('', '미확인')))) AS wanted
    FROM active
    WHERE run_date = (SELECT max(run_date) FROM source_exports) AND (experience = '' OR TRY_CAST(experience AS DOUBLE) <= 3)
),
fits AS (
    SELECT *, CAST(len(wanted) AS INTEGER) AS asked, CAST(len(list_filter(wanted, lambda s: s IN ('sql', 'python', 'tableau'))) AS INTEGER) AS matched,
        list_filter(wanted, lambda s: s NOT IN ('sql', 'python', 'tableau')) AS missing
    FROM latest
),
scored AS (SELECT *, CASE WHEN asked > 0 THEN matched / asked END AS coverage FROM fits)
SELECT CAST(row_number() OVER (ORDER BY matched DESC, coverage DESC NULLS LAST, url) AS INTEGER) AS rank,
    url, source, company, title, deadline, asked, matched, coverage, missing
FROM scored
