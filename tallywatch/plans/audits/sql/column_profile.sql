WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM $1)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    '$1' AS table_name, d.column_name, count(c.column_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(*) FILTER (if(column_type = 'DOUBLE', cell LIKE '%nan', trim(cell, ' ') = ''))
        AS blank_count,
    count(DISTINCT if(column_type = 'DOUBLE' AND cell IN ('-0.0', '-nan'), cell[2:], cell))
        AS distinct_count,
    max(length(cell)) FILTER (column_type = 'VARCHAR') AS max_length
FROM (DESCRIBE $1) d
LEFT JOIN cells c ON c.column_name = d.column_name
GROUP BY d.column_name
