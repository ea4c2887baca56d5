SELECT source, count(*) AS postings FROM prior_snapshot GROUP BY 1
