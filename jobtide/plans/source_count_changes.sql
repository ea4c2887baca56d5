WITH runs AS (SELECT DISTINCT run_date FROM source_exports),
boards AS (SELECT * FROM (VALUES ('wanted'), ('saramin'), ('jobkorea'), ('remember')) t(file_source)),
counts AS (
    SELECT r.run_date, b.file_source,
        (SELECT count(DISTINCT export_row) FROM source_exports s WHERE s.run_date = r.run_date AND s.file_source = b.file_source) AS rows
    FROM runs r, boards b
)
SELECT run_date, file_source, rows,
    lag(rows) OVER (PARTITION BY file_source ORDER BY run_date) AS previous_rows,
    CASE WHEN lag(rows) OVER (PARTITION BY file_source ORDER BY run_date) > 0
        THEN rows / lag(rows) OVER (PARTITION BY file_source ORDER BY run_date) END AS ratio
FROM counts
