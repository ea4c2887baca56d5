WITH docs AS (
    SELECT row_number() OVER () AS did, industry,
        regexp_extract_all(translate(description, chr(10) || chr(13) || '•-·.,()', '         '), '[가-힣a-zA-Z0-9+#.]{2,}') AS toks
    FROM prior_snapshot
    WHERE industry IN ('금융·보험', 'IT·플랫폼·SaaS', '이커머스·유통', '미디어·콘텐츠', '헬스케어·바이오', '교육')
),
flat AS (SELECT did, industry, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM docs),
kept AS (
    SELECT did, industry, tok, row_number() OVER (PARTITION BY did ORDER BY pos) AS k FROM flat
    WHERE tok NOT IN (SELECT term FROM rule_terms WHERE rule_set = 'stop_word')
),
pairs AS (SELECT a.industry, a.tok || ' ' || b.tok AS phrase FROM kept a JOIN kept b ON a.did = b.did AND b.k = a.k + 1),
counts AS (SELECT industry, phrase, count(*) AS occurrences FROM pairs GROUP BY 1, 2)
SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY occurrences DESC, phrase) AS INTEGER) AS rank,
    phrase, occurrences
FROM counts QUALIFY rank <= 15
