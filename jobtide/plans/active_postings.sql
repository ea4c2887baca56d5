WITH {{curation}}
SELECT * FROM active
