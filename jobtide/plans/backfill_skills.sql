WITH {{curation}}
SELECT export_row, skills FROM skills_filled
