WITH {{curation}}
SELECT * FROM curated WHERE run_date = DATE '2026-06-12'
