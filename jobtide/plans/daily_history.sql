WITH {{curation}},
per_run AS (
    SELECT run_date, count(*) AS total_jobs, count(*) FILTER (WHERE is_new) AS new_jobs,
        count(*) FILTER (WHERE source = '원티드') AS wanted_count,
        count(*) FILTER (WHERE source = '사람인') AS saramin_count,
        count(*) FILTER (WHERE source = '잡코리아') AS jobkorea_count,
        count(*) FILTER (WHERE source = '리멤버') AS remember_count,
        count(*) FILTER (WHERE contains(industry, '금융·보험')) AS insurance_jobs
    FROM flagged GROUP BY 1
),
closed_n AS (SELECT run_date, count(*) AS n FROM closed GROUP BY 1),
pieces AS (SELECT run_date, trim(p) AS skill FROM (SELECT run_date, unnest(string_split(skills, ',')) AS p FROM curated)),
counts AS (SELECT run_date, skill, count(*) AS cnt FROM pieces WHERE skill <> '' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY cnt DESC, skill) AS rk FROM counts),
tops AS (SELECT run_date, list({'skill': skill, 'count': cnt} ORDER BY rk) AS top_skills FROM ranked WHERE rk <= 5 GROUP BY 1)
SELECT p.run_date, total_jobs, new_jobs, coalesce(c.n, 0) AS closed_jobs, wanted_count, saramin_count, jobkorea_count,
    remember_count, insurance_jobs, coalesce(t.top_skills, []) AS top_skills
FROM per_run p LEFT JOIN closed_n c USING (run_date) LEFT JOIN tops t USING (run_date)
