WITH x AS (SELECT v FROM (SELECT TRY_CAST(trim(experience) AS DOUBLE) AS v FROM prior_snapshot) WHERE v IS NOT NULL AND NOT isnan(v)),
b AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN min(v) = max(v) THEN min(v) + 0.5 ELSE max(v) END AS hi
    FROM x HAVING count(*) > 0
),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 10) AS lower, lo + i * ((hi - lo) / 10) AS upper FROM b, range(1, 11) r(i))
SELECT bin, lower, upper,
    (SELECT count(*) FROM x WHERE x.v >= bins.lower AND (x.v < bins.upper OR (bins.bin = 10 AND x.v <= (SELECT hi FROM b)))) AS postings
FROM bins
