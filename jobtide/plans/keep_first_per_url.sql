SELECT export_row, run_date, file_source, line_no, url
FROM (SELECT DISTINCT ON (export_row) * FROM source_exports)
QUALIFY row_number() OVER (PARTITION BY run_date, file_source, coalesce(url, '') ORDER BY line_no, export_row) = 1
