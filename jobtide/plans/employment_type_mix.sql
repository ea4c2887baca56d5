WITH {{curation}},
sizes AS (SELECT run_date, count(*) AS n FROM curated GROUP BY 1)
SELECT c.run_date, c.employment_type, count(*) AS postings, count(*) / any_value(s.n) AS share
FROM curated c JOIN sizes s USING (run_date) GROUP BY 1, 2
