SELECT industry, count(*) AS postings, count(*) / (SELECT count(*) FROM prior_snapshot) AS share
FROM prior_snapshot GROUP BY 1
