WITH {{curation}},
latest AS (SELECT max(run_date) AS d FROM source_exports),
rows AS (
    SELECT CASE WHEN regexp_matches(substr(deadline, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
        THEN TRY_CAST(substr(deadline, 1, 10) AS DATE) END AS closing
    FROM active WHERE run_date = (SELECT d FROM latest)
)
SELECT closing, count(*) AS postings, CAST(date_diff('day', (SELECT d FROM latest), closing) AS INTEGER) AS days_left
FROM rows GROUP BY closing
