WITH {{curation}}
SELECT export_row, industry_class FROM industry_cls
