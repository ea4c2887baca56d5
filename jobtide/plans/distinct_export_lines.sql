SELECT DISTINCT ON (export_row) * FROM source_exports
