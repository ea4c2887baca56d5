SELECT run_date, file_source, count(DISTINCT export_row) AS rows, max(loaded_at) AS last_loaded
FROM source_exports GROUP BY 1, 2
