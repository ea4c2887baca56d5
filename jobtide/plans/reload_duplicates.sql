SELECT export_row, any_value(run_date) AS run_date, any_value(file_source) AS file_source, any_value(line_no) AS line_no,
    count(*) AS copies
FROM source_exports GROUP BY export_row HAVING count(*) > 1
