WITH {{curation}},
loaded AS (SELECT run_date, count(*) AS loaded FROM conformed GROUP BY 1),
after_url AS (SELECT run_date, count(*) AS n FROM pass1 GROUP BY 1),
after_pair AS (SELECT run_date, count(*) AS n FROM deduped GROUP BY 1),
after_skills AS (SELECT run_date, count(*) AS n FROM curated GROUP BY 1),
act AS (SELECT run_date, count(*) AS n FROM active GROUP BY 1)
SELECT l.run_date, l.loaded, coalesce(u.n, 0) AS after_url, coalesce(p.n, 0) AS after_company_title,
    coalesce(s.n, 0) AS after_skills, coalesce(a.n, 0) AS active, coalesce(s.n, 0) - coalesce(a.n, 0) AS expired
FROM loaded l
LEFT JOIN after_url u USING (run_date)
LEFT JOIN after_pair p USING (run_date)
LEFT JOIN after_skills s USING (run_date)
LEFT JOIN act a USING (run_date)
