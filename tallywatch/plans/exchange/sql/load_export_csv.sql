SELECT * EXCLUDE (file_name, line_no), count(*) AS copies
FROM ${export_records}
GROUP BY ALL
