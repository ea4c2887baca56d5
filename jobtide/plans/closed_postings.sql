WITH {{curation}}
SELECT run_date, url FROM closed
