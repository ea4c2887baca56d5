WITH {{curation}}
SELECT run_date, source, industry, location, count(*) AS postings, count(DISTINCT company) AS companies,
    avg(CASE WHEN experience <> '' THEN CAST(experience AS DOUBLE) END) AS mean_experience
FROM curated
GROUP BY GROUPING SETS (
    (run_date), (run_date, source), (run_date, industry), (run_date, location), (run_date, source, industry),
    (run_date, source, location), (run_date, industry, location), (run_date, source, industry, location)
)
