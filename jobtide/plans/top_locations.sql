SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, location) AS INTEGER) AS rank, location, count(*) AS postings
FROM prior_snapshot GROUP BY location
ORDER BY postings DESC, location LIMIT 15
