WITH RECURSIVE {{curation}},
e AS (SELECT DISTINCT url, company, title FROM conformed WHERE url <> ''),
links AS (SELECT DISTINCT a.url AS u, b.url AS v FROM e a JOIN e b ON a.company = b.company AND a.title = b.title),
reach(u, v) AS (SELECT u, v FROM links UNION SELECT r.u, l.v FROM reach r JOIN links l ON r.v = l.u)
SELECT u AS url, min(v) AS component, count(DISTINCT v) AS size FROM reach GROUP BY u
