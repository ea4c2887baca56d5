WITH {{curation}},
latest AS (SELECT max(run_date) AS d FROM source_exports),
snap AS (SELECT * FROM curated WHERE run_date = (SELECT d FROM latest)),
pieces AS (SELECT trim(p) AS skill FROM (SELECT unnest(string_split(skills, ',')) AS p FROM snap)),
n AS (SELECT count(*) AS total FROM snap),
demand AS (
    SELECT skill, count(*) AS mentions, floor((2000 * count(*) + any_value(total)) / (2 * any_value(total))) / 10 AS ratio
    FROM pieces, n WHERE skill NOT IN ('', '미확인') GROUP BY skill
)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, skill) AS INTEGER) AS rank, skill, mentions, ratio
FROM demand ORDER BY mentions DESC, skill LIMIT 10
