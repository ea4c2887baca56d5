WITH {{curation}}
SELECT * FROM conformed
