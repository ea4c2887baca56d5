WITH {{curation}},
firsts AS (SELECT url, min(run_date) AS first_run FROM curated WHERE url <> '' GROUP BY 1),
news AS (SELECT run_date, url FROM flagged WHERE is_new),
marked AS (
    SELECT n.run_date,
        n.url <> '' AND (n.url IN (SELECT url FROM prior_snapshot WHERE url <> '') OR coalesce(f.first_run < n.run_date, false)) AS is_returning
    FROM news n LEFT JOIN firsts f USING (url)
),
per_run AS (SELECT run_date, count(*) AS new_postings, count(*) FILTER (WHERE is_returning) AS n_returning FROM marked GROUP BY 1)
SELECT d.run_date, coalesce(p.new_postings, 0) AS new_postings, coalesce(p.n_returning, 0) AS "returning",
    coalesce(p.new_postings, 0) - coalesce(p.n_returning, 0) AS first_time
FROM run_dates d LEFT JOIN per_run p USING (run_date)
