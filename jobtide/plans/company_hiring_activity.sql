WITH {{curation}},
daily AS (SELECT company, run_date, count(*) AS n FROM curated GROUP BY 1, 2)
SELECT c.company, count(DISTINCT c.url) AS postings, CAST(count(DISTINCT c.run_date) AS INTEGER) AS active_runs,
    (SELECT max(n) FROM daily d WHERE d.company = c.company) AS peak_daily,
    min(c.run_date) AS first_run, max(c.run_date) AS last_run, bool_or(c.industry = '헤드헌팅') AS agency
FROM curated c GROUP BY 1
