WITH toks AS (SELECT unnest(regexp_extract_all(description, '[가-힣a-zA-Z0-9+#.]{2,}')) AS token FROM prior_snapshot),
kept AS (SELECT token FROM toks WHERE token NOT IN (SELECT term FROM rule_terms WHERE rule_set = 'stop_word'))
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, token) AS INTEGER) AS rank, token, count(*) AS occurrences
FROM kept GROUP BY token ORDER BY occurrences DESC, token LIMIT 20
