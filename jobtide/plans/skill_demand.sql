WITH pieces AS (SELECT trim(p) AS skill FROM (SELECT unnest(string_split(skills, ',')) AS p FROM prior_snapshot)),
n AS (SELECT count(*) AS total FROM prior_snapshot)
SELECT skill, count(*) AS mentions,
    floor((2000 * count(*) + any_value(total)) / (2 * any_value(total))) / 10 AS ratio
FROM pieces, n WHERE skill NOT IN ('', '미확인') GROUP BY skill
