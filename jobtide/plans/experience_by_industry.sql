WITH x AS (SELECT industry, TRY_CAST(trim(experience) AS DOUBLE) AS v FROM prior_snapshot)
SELECT industry, count(*) AS postings, count(v) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median, min(v) AS min, max(v) AS max
FROM x GROUP BY 1
