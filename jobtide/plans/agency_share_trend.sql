WITH {{curation}}
SELECT run_date, count(*) AS postings, count(*) FILTER (WHERE industry = '헤드헌팅') AS agency_postings,
    count(*) FILTER (WHERE industry = '헤드헌팅') / count(*) AS share
FROM curated GROUP BY 1
