WITH {{curation}}
SELECT run_date, source, count(*) AS postings, count(*) FILTER (WHERE salary NOT IN ('', '미공개')) AS disclosed,
    count(*) FILTER (WHERE salary NOT IN ('', '미공개')) / count(*) AS share
FROM curated GROUP BY 1, 2
