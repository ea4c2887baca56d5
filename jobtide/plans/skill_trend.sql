WITH {{curation}},
sizes AS (SELECT run_date, count(*) AS n FROM curated GROUP BY 1),
pieces AS (
    SELECT run_date, trim(p) AS skill
    FROM (SELECT run_date, unnest(string_split(skills, ',')) AS p FROM curated)
)
SELECT p.run_date, p.skill, count(*) AS mentions, count(*) / any_value(s.n) AS share
FROM pieces p JOIN sizes s USING (run_date)
WHERE p.skill NOT IN ('', '미확인')
GROUP BY 1, 2
