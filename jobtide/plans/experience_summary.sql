WITH x AS (SELECT TRY_CAST(trim(experience) AS DOUBLE) AS v FROM prior_snapshot)
SELECT count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM x WHERE v IS NULL OR NOT isnan(v)
