WITH docs AS (
    SELECT row_number() OVER () AS did,
        regexp_extract_all(translate(description, chr(10) || chr(13) || '•-·.,()', '         '), '[가-힣a-zA-Z0-9+#.]{2,}') AS toks
    FROM prior_snapshot
),
flat AS (SELECT did, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM docs),
kept AS (
    SELECT did, tok, row_number() OVER (PARTITION BY did ORDER BY pos) AS k FROM flat
    WHERE tok NOT IN (SELECT term FROM rule_terms WHERE rule_set = 'stop_word')
),
pairs AS (SELECT a.tok || ' ' || b.tok AS phrase FROM kept a JOIN kept b ON a.did = b.did AND b.k = a.k + 1)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, phrase) AS INTEGER) AS rank, phrase, count(*) AS occurrences
FROM pairs GROUP BY phrase ORDER BY occurrences DESC, phrase LIMIT 20
