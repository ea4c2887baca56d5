WITH {{curation}}
SELECT * FROM deduped
