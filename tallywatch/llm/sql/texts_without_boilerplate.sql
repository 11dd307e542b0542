WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS lines FROM documents)
    )
), judged AS (
    SELECT
        *, if(len(regexp_extract_all(content, '[^\x20\x09-\x0D]+')) >= 3, 4, 10) AS min_sites,
        content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= min_sites AS goes
    FROM lines
)
SELECT
    doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed,
    if(n_lines > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''), NULL)
        AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
