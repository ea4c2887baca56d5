SELECT run_date, file_source, count(DISTINCT export_row) AS rows, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
    CAST(date_diff('day', run_date, CAST(max(loaded_at) AS DATE)) AS INTEGER) AS late_days
FROM source_exports GROUP BY 1, 2
