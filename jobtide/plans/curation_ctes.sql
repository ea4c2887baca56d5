conformed AS (
    SELECT DISTINCT ON (export_row)
        export_row,
        run_date,
        CASE file_source WHEN 'wanted' THEN 1 WHEN 'saramin' THEN 2 WHEN 'jobkorea' THEN 3 WHEN 'remember' THEN 4 END AS source_rank,
        line_no,
        CASE file_source WHEN 'wanted' THEN '원티드' WHEN 'saramin' THEN '사람인' WHEN 'jobkorea' THEN '잡코리아' WHEN 'remember' THEN '리멤버' END AS source,
        coalesce(company, '') AS company,
        coalesce(title, '') AS title,
        coalesce(industry, '') AS industry,
        coalesce(location, '') AS location,
        coalesce(experience, '') AS experience,
        CASE WHEN coalesce(employment_type, '') = '' THEN '미공개' ELSE employment_type END AS employment_type,
        CASE WHEN coalesce(salary, '') = '' THEN '미공개' ELSE salary END AS salary,
        coalesce(skills, '') AS skills,
        coalesce(deadline, '') AS deadline,
        coalesce(url, '') AS url,
        coalesce(description, '') AS description,
        coalesce(crawled_at, '') AS crawled_at
    FROM source_exports
),
pass1 AS (
    SELECT * FROM conformed
    QUALIFY row_number() OVER (PARTITION BY run_date, url ORDER BY source_rank, line_no, export_row) = 1
),
deduped AS (
    SELECT * FROM pass1
    QUALIFY row_number() OVER (PARTITION BY run_date, company, title ORDER BY source_rank, line_no, export_row) = 1
),
ind_t1 AS (
    SELECT c.export_row, arg_min(r.label, r.term_order) AS lab
    FROM conformed c JOIN rule_terms r ON r.rule_set = 'company_override' AND c.company = r.term AND r.label IS NOT NULL
    GROUP BY 1
),
ind_t2 AS (
    SELECT DISTINCT c.export_row
    FROM conformed c JOIN rule_terms r ON r.rule_set = 'agency' AND contains(lower(c.company), lower(r.term))
),
ind_t3 AS (
    SELECT c.export_row, arg_min(r.label, r.term_order) AS lab
    FROM conformed c JOIN rule_terms r ON r.rule_set = 'label_map' AND contains(c.industry, r.term) AND r.label IS NOT NULL
    GROUP BY 1
),
class_order AS (
    SELECT label, min(term_order) AS o FROM rule_terms WHERE rule_set = 'industry_keyword' AND label IS NOT NULL GROUP BY 1
),
ind_t4 AS (
    SELECT c.export_row, arg_min(r.label, co.o) AS lab
    FROM conformed c
    JOIN rule_terms r
        ON r.rule_set = 'industry_keyword'
        AND contains(lower(c.description || ' ' || c.title || ' ' || c.company || ' '), lower(r.term))
    JOIN class_order co ON co.label = r.label
    GROUP BY 1
),
industry_cls AS (
    SELECT c.export_row,
        coalesce(t1.lab, CASE WHEN t2.export_row IS NOT NULL THEN '헤드헌팅' END, t3.lab, t4.lab, '기타') AS industry_class
    FROM conformed c
    LEFT JOIN ind_t1 t1 USING (export_row)
    LEFT JOIN ind_t2 t2 USING (export_row)
    LEFT JOIN ind_t3 t3 USING (export_row)
    LEFT JOIN ind_t4 t4 USING (export_row)
),
skill_found AS (
    SELECT c.export_row, string_agg(r.term, ', ' ORDER BY r.term_order) AS found
    FROM conformed c
    JOIN rule_terms r ON r.rule_set = 'skill' AND contains(lower(c.description || ' ' || c.title), lower(r.term))
    GROUP BY 1
),
skills_filled AS (
    SELECT c.export_row,
        CASE
            WHEN c.skills <> '' THEN c.skills
            WHEN regexp_matches(c.description || ' ' || c.title, '^\s*$') THEN ''
            WHEN f.found IS NOT NULL THEN f.found
            WHEN c.source = '사람인' THEN '미확인'
            ELSE ''
        END AS skills
    FROM conformed c LEFT JOIN skill_found f USING (export_row)
),
exp_text AS (
    SELECT export_row,
        CASE WHEN experience IN ('', 'nan') THEN
            CASE
                WHEN regexp_matches(t, '경력\s*(\d+)년\s*이상') THEN regexp_extract(t, '경력\s*(\d+)년\s*이상', 1)
                WHEN regexp_matches(t, '경력\s*(\d+)\s*~\s*(\d+)년') THEN regexp_extract(t, '경력\s*(\d+)\s*~\s*(\d+)년', 1)
                WHEN regexp_matches(t, '(\d+)년\s*이상\s*경력') THEN regexp_extract(t, '(\d+)년\s*이상\s*경력', 1)
                WHEN regexp_matches(t, '경력\s*(\d+)년') THEN regexp_extract(t, '경력\s*(\d+)년', 1)
                WHEN regexp_matches(t, '신입\s*[·/]\s*경력') THEN '0'
                WHEN regexp_matches(t, '경력\s*무관') THEN '0'
                WHEN contains(t, '신입행원') THEN '0'
                WHEN contains(t, '신입') THEN '0'
                WHEN contains(t, '대리급') THEN '3'
                WHEN contains(t, '과장급') THEN '5'
                WHEN contains(t, '차장급') THEN '7'
                WHEN contains(t, '부장급') THEN '10'
                ELSE ''
            END
        ELSE experience END AS x
    FROM (SELECT *, description || ' ' || title AS t FROM conformed)
),
exp_years AS (
    SELECT export_row,
        CASE
            WHEN trim(x) = '' THEN NULL
            WHEN contains(x, '신입') AND NOT contains(x, '경력') THEN 0
            WHEN contains(x, '무관') THEN 0
            ELSE TRY_CAST(nullif(regexp_extract(x, '(\d+)', 1), '') AS INTEGER)
        END AS experience_years
    FROM exp_text
),
emp AS (
    SELECT export_row,
        CASE WHEN employment_type NOT IN ('', 'nan', '미공개') THEN employment_type ELSE
            CASE
                WHEN contains(lower(title), '인턴') OR contains(lower(title), 'intern') THEN '인턴'
                WHEN contains(w, '계약직') OR contains(w, '계약 직') OR contains(w, 'contract') THEN '계약직'
                WHEN contains(w, '프리랜서') OR contains(w, 'freelance') THEN '프리랜서'
                WHEN contains(w, '정규직') OR contains(w, '정규 직') THEN '정규직'
                ELSE '미공개'
            END
        END AS employment_type
    FROM (SELECT *, lower(title) || ' ' || lower(substr(description, 1, 200)) AS w FROM conformed)
),
curated AS (
    SELECT d.run_date, d.source, d.company, d.title, i.industry_class AS industry, d.location,
        coalesce(CAST(y.experience_years AS VARCHAR), '') AS experience, m.employment_type, d.salary, s.skills,
        d.deadline, d.url, d.description, d.crawled_at
    FROM deduped d
    JOIN industry_cls i USING (export_row)
    JOIN skills_filled s USING (export_row)
    JOIN exp_years y USING (export_row)
    JOIN emp m USING (export_row)
    WHERE s.skills <> '' OR d.source = '사람인'
),
run_dates AS (SELECT DISTINCT run_date FROM curated),
run_links AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_date FROM run_dates),
prev_urls AS (
    SELECT l.run_date, c.url FROM run_links l JOIN curated c ON c.run_date = l.prev_date
    UNION
    SELECT (SELECT min(run_date) FROM run_dates), url FROM prior_snapshot
),
flagged AS (
    SELECT c.*, p.url IS NULL AS is_new
    FROM curated c LEFT JOIN prev_urls p ON p.run_date = c.run_date AND p.url = c.url
),
closed AS (
    SELECT p.run_date, p.url FROM prev_urls p
    WHERE p.run_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM curated c WHERE c.run_date = p.run_date AND c.url = p.url)
),
active AS (
    SELECT * FROM curated
    WHERE deadline IN ('', '상시채용') OR replace(substr(deadline, 1, 10), '-', '.') >= strftime(run_date, '%Y.%m.%d')
)
