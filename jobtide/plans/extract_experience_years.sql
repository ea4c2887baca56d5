WITH {{curation}}
SELECT export_row, experience_years FROM exp_years
