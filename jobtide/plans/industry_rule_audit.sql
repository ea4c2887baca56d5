WITH {{curation}},
rules AS (
    SELECT *, CASE rule_set WHEN 'company_override' THEN 1 WHEN 'agency' THEN 2 WHEN 'label_map' THEN 3 WHEN 'industry_keyword' THEN 4 END AS tier
    FROM rule_terms WHERE rule_set IN ('company_override', 'agency', 'label_map', 'industry_keyword')
),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY term_order, rule_id) AS place FROM rules
),
placed AS (
    SELECT *, CASE WHEN tier = 4 THEN min(place) OVER (PARTITION BY tier, label) ELSE 0 END AS class_place FROM ordered
),
hits AS (
    SELECT c.export_row, r.*
    FROM conformed c JOIN placed r ON CASE r.tier
        WHEN 1 THEN c.company = r.term
        WHEN 2 THEN contains(lower(c.company), lower(r.term))
        WHEN 3 THEN contains(c.industry, r.term)
        ELSE contains(lower(c.description || ' ' || c.title || ' ' || c.company || ' '), lower(r.term)) END
),
deciding AS (
    SELECT export_row, rule_id FROM hits WHERE label IS NOT NULL OR tier = 2
    QUALIFY row_number() OVER (PARTITION BY export_row ORDER BY tier, class_place, place) = 1
),
matched AS (SELECT rule_id, count(*) AS n FROM hits GROUP BY rule_id),
decided AS (SELECT rule_id, count(*) AS n FROM deciding GROUP BY rule_id)
SELECT r.rule_id, r.rule_set, r.term, r.label, coalesce(m.n, 0) AS matched, coalesce(d.n, 0) AS decided
FROM rules r LEFT JOIN matched m USING (rule_id) LEFT JOIN decided d USING (rule_id)
