WITH names AS (
    SELECT
        transaction_id, event_time,
        unnest(['merchant', 'location', 'country']) AS list_name,
        unnest([merchant, location, location]) AS name
    FROM ${valid_transactions}
)
SELECT transaction_id, n.list_name, count(*) AS entry_count, min(entry_id) AS first_entry_id
FROM names n
JOIN block_lists b ON b.list_name = n.list_name AND ${match_name:entry} = ${match_name:name}
WHERE coalesce(listed_at <= event_time, true) AND coalesce(delisted_at > event_time, true)
GROUP BY transaction_id, n.list_name
