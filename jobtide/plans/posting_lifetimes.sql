WITH {{curation}},
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS idx FROM (SELECT DISTINCT run_date FROM source_exports)),
seen AS (SELECT c.*, r.idx FROM curated c JOIN runs r USING (run_date) WHERE c.url <> ''),
marked AS (SELECT *, coalesce(lag(idx) OVER (PARTITION BY url ORDER BY idx) <> idx - 1, true) AS starts FROM seen)
SELECT url, arg_min(source, run_date) AS source, arg_min(company, run_date) AS company, arg_min(title, run_date) AS title,
    min(run_date) AS first_seen, max(run_date) AS last_seen, CAST(count(*) AS INTEGER) AS runs_present,
    CAST(count(*) FILTER (WHERE starts) AS INTEGER) AS spells
FROM marked GROUP BY url
