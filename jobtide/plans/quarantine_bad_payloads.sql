WITH pages AS (SELECT DISTINCT ON (page_id) * FROM landed_pages),
tagged AS (
    SELECT page_id, run_date, source, kind,
        CASE
            WHEN status <> 200 THEN 'status'
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN source IN ('wanted', 'remember', 'saramin') AND NOT coalesce(json_valid(body), false) THEN 'invalid_json'
        END AS reason
    FROM pages
)
SELECT * FROM tagged WHERE reason IS NOT NULL
