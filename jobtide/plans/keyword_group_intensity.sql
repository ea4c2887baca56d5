WITH inds AS (
    SELECT * FROM (VALUES ('금융·보험'), ('이커머스·유통'), ('IT·플랫폼·SaaS'), ('미디어·콘텐츠'), ('헬스케어·바이오'), ('교육')) t(industry)
),
groups AS (SELECT label AS competency FROM rule_terms WHERE rule_set = 'competency' AND label IS NOT NULL GROUP BY 1),
terms AS (SELECT label AS competency, lower(term) AS t FROM rule_terms WHERE rule_set = 'competency' AND label IS NOT NULL),
posts AS (SELECT industry, lower(title || ' ' || description || ' ' || skills) AS txt FROM prior_snapshot),
occ AS (
    SELECT p.industry, m.competency, sum(len(regexp_extract_all(p.txt, regexp_escape(m.t)))) AS occurrences
    FROM posts p, terms m GROUP BY 1, 2
),
sizes AS (SELECT industry, count(*) AS n FROM prior_snapshot GROUP BY 1),
grid AS (SELECT i.industry, g.competency FROM inds i, groups g)
SELECT g.industry, g.competency, coalesce(o.occurrences, 0) AS occurrences, coalesce(s.n, 0) AS postings,
    CASE WHEN coalesce(s.n, 0) > 0 THEN floor((200 * coalesce(o.occurrences, 0) + s.n) / (2 * s.n)) / 100 END AS per_posting
FROM grid g
LEFT JOIN occ o ON o.industry = g.industry AND o.competency = g.competency
LEFT JOIN sizes s ON s.industry = g.industry
