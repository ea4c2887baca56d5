WITH {{curation}}
SELECT * FROM flagged
