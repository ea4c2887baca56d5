WITH {{curation}}
SELECT export_row, employment_type FROM emp
