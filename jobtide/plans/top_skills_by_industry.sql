WITH pieces AS (
    SELECT industry, trim(p) AS skill FROM (SELECT industry, unnest(string_split(skills, ',')) AS p FROM prior_snapshot)
),
sizes AS (SELECT industry, count(*) AS industry_postings FROM prior_snapshot GROUP BY 1),
counts AS (SELECT industry, skill, count(*) AS mentions FROM pieces WHERE skill NOT IN ('', '미확인') GROUP BY 1, 2)
SELECT c.industry, CAST(row_number() OVER (PARTITION BY c.industry ORDER BY c.mentions DESC, c.skill) AS INTEGER) AS rank,
    c.skill, c.mentions, s.industry_postings
FROM counts c JOIN sizes s USING (industry)
QUALIFY rank <= 5
