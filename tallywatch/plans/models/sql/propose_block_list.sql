WITH RECURSIVE covers AS (
    SELECT
        is_fraud, ${match_name:location} AS place, ${match_name:merchant} AS shop,
        unnest(['location', 'merchant']) AS list_name, unnest([place, shop]) AS entry
    FROM ${distinct_transactions}
    WHERE is_fraud IS NOT NULL
),
picks AS (
    SELECT
        0 AS pick_no, '' AS list_name, '' AS entry, 0::BIGINT AS frauds, 0::BIGINT AS honest,
        []::VARCHAR[] AS taken
    UNION ALL
    SELECT * FROM (
        SELECT
            pick_no + 1, c.list_name, c.entry, count(*) FILTER (is_fraud) AS good,
            count(*) FILTER (NOT is_fraud) AS harm, list_append(taken, c.list_name || c.entry)
        FROM picks
        JOIN covers c ON NOT list_has_any(taken, ['location' || place, 'merchant' || shop])
        WHERE pick_no < 20 AND c.entry IS NOT NULL
        GROUP BY pick_no, taken, c.list_name, c.entry
        HAVING good > harm
        ORDER BY good - harm DESC, c.list_name, c.entry
        LIMIT 1
    )
)
SELECT pick_no, list_name, entry, frauds, honest FROM picks WHERE pick_no > 0
