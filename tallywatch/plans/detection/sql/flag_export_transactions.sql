WITH records AS ${export_records}
SELECT * FROM ${flagged_rows:records}
