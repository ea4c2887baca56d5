WITH {{curation}}
SELECT run_date, industry, count(*) AS postings, count(*) FILTER (WHERE is_new) AS new_postings
FROM flagged GROUP BY 1, 2
