WITH sets AS (
    SELECT row_number() OVER () AS rid, list_distinct(list_filter(list_transform(string_split(skills, ','), lambda p: trim(p)),
        lambda p: p NOT IN ('', '미확인'))) AS s
    FROM prior_snapshot
),
items AS (SELECT rid, unnest(s) AS skill FROM sets)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
FROM items a JOIN items b ON a.rid = b.rid AND a.skill < b.skill
GROUP BY 1, 2
