WITH {{curation}},
sizes AS (SELECT run_date, count(*) AS n FROM curated GROUP BY 1),
pieces AS (SELECT run_date, trim(p) AS skill FROM (SELECT run_date, unnest(string_split(skills, ',')) AS p FROM curated)),
counts AS (SELECT run_date, skill, count(*) AS m FROM pieces WHERE skill NOT IN ('', '미확인') GROUP BY 1, 2),
weeks AS (
    SELECT d.run_date, d.n, (SELECT sum(w.n) FROM sizes w WHERE w.run_date BETWEEN d.run_date - 7 AND d.run_date - 1) AS week_n FROM sizes d
),
grid AS (
    SELECT DISTINCT d.run_date, d.n, d.week_n, c.skill FROM weeks d JOIN counts c ON c.run_date BETWEEN d.run_date - 7 AND d.run_date
),
filled AS (
    SELECT g.*, coalesce((SELECT m FROM counts c WHERE c.run_date = g.run_date AND c.skill = g.skill), 0) AS m,
        coalesce((SELECT sum(m) FROM counts c WHERE c.skill = g.skill AND c.run_date BETWEEN g.run_date - 7 AND g.run_date - 1), 0) AS week_m
    FROM grid g
)
SELECT run_date, skill, m AS mentions, m / n AS share, week_m / week_n AS week_share,
    CASE WHEN week_m > 0 THEN (m / n) / (week_m / week_n) END AS lift,
    CASE WHEN week_n IS NOT NULL THEN m > 0 AND m * week_n >= 2 * week_m * n END AS jump
FROM filled
