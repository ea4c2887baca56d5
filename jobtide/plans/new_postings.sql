WITH {{curation}}
SELECT run_date, url, source, company, title, deadline FROM flagged WHERE is_new
