WITH toks AS (SELECT unnest(regexp_extract_all(description, '[가-힣a-zA-Z+#]{2,}')) AS word FROM prior_snapshot),
kept AS (SELECT word FROM toks WHERE word NOT IN (SELECT term FROM rule_terms WHERE rule_set = 'stop_word'))
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word, count(*) AS weight
FROM kept GROUP BY word ORDER BY weight DESC, word LIMIT 100
