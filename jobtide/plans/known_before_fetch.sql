WITH versions AS (
WITH {{curation}},
runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS idx, lead(run_date) OVER (ORDER BY run_date) AS next_run
    FROM (SELECT DISTINCT run_date FROM source_exports)
),
seen AS (
    SELECT c.*, r.idx, r.next_run,
        row(source, company, title, industry, location, experience, employment_type, salary, skills, deadline, description) AS state
    FROM curated c JOIN runs r USING (run_date) WHERE url <> ''
),
marked AS (
    SELECT *, coalesce(lag(idx) OVER w <> idx - 1, true) OR lag(state) OVER w IS DISTINCT FROM state AS starts
    FROM seen WINDOW w AS (PARTITION BY url ORDER BY idx)
),
versions AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY url ORDER BY idx) AS version FROM marked)
SELECT url, min(run_date) AS valid_from, (array_agg(next_run ORDER BY idx DESC))[1] AS valid_to,
    any_value(source) AS source, any_value(company) AS company, any_value(title) AS title, any_value(industry) AS industry,
    any_value(location) AS location, any_value(experience) AS experience, any_value(employment_type) AS employment_type,
    any_value(salary) AS salary, any_value(skills) AS skills, any_value(deadline) AS deadline, any_value(description) AS description
FROM versions GROUP BY url, version
),
fetched AS (
    SELECT DISTINCT page_id, run_date,
        CASE source WHEN 'wanted' THEN 'https://www.wdjobs.example/wd/' ELSE 'https://www.jkcareer.example/Recruit/GI_Read/' END || posting_id AS url
    FROM landed_pages WHERE kind = 'detail' AND source IN ('wanted', 'jobkorea') AND posting_id IS NOT NULL
)
SELECT f.page_id, f.run_date, f.url, v.valid_from AS known_since, v.company, v.title, v.skills, v.deadline,
    v.valid_from IS NOT NULL AND (v.valid_to IS NULL OR v.valid_to >= f.run_date) AS listed
FROM fetched f LEFT JOIN versions v ON v.url = f.url AND v.valid_from =
    (SELECT max(w.valid_from) FROM versions w WHERE w.url = f.url AND w.valid_from < f.run_date)
