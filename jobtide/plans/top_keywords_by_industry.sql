WITH toks AS (
    SELECT industry, unnest(regexp_extract_all(description, '[가-힣a-zA-Z0-9+#.]{2,}')) AS token FROM prior_snapshot
    WHERE industry IN ('금융·보험', 'IT·플랫폼·SaaS', '이커머스·유통', '미디어·콘텐츠', '헬스케어·바이오', '교육')
),
counts AS (
    SELECT industry, token, count(*) AS occurrences FROM toks
    WHERE token NOT IN (SELECT term FROM rule_terms WHERE rule_set = 'stop_word') GROUP BY 1, 2
)
SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY occurrences DESC, token) AS INTEGER) AS rank,
    token, occurrences
FROM counts QUALIFY rank <= 15
