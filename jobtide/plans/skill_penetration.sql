WITH inds AS (SELECT * FROM (VALUES ('금융·보험'), ('이커머스·유통'), ('IT·플랫폼·SaaS'), ('미디어·콘텐츠')) t(industry)),
terms AS (SELECT * FROM (VALUES ('SQL'), ('Python'), ('통계'), ('Tableau'), ('A/B'), ('KPI'), ('Power BI'), ('ETL'), ('퍼널'), ('GA4')) t(term)),
grid AS (SELECT industry, term FROM inds, terms),
counts AS (
    SELECT g.industry, g.term,
        (SELECT count(*) FROM prior_snapshot p WHERE p.industry = g.industry AND contains(lower(p.skills), lower(g.term))) AS postings,
        (SELECT count(*) FROM prior_snapshot p WHERE p.industry = g.industry) AS size
    FROM grid g
)
SELECT industry, term, postings,
    CASE WHEN size = 0 THEN 0.0 ELSE floor((2000 * postings + size) / (2 * size)) / 10 END AS ratio
FROM counts
