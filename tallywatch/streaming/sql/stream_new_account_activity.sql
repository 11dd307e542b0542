WITH openings AS (
    SELECT account_id, ${parse_time:created_at} AS opened_at
    FROM ${account_messages}
    WHERE opened_at BETWEEN arrived_at - INTERVAL 7 DAYS AND arrived_at + INTERVAL 7 DAYS
),
uses AS (
    SELECT transaction_id, account_id, ${parse_time:timestamp} AS event_time, amount
    FROM ${transaction_messages}
    WHERE transaction_id IS NOT NULL
        AND event_time BETWEEN arrived_at - INTERVAL 7 DAYS AND arrived_at + INTERVAL 7 DAYS
)
SELECT DISTINCT transaction_id, account_id, opened_at, event_time, amount
FROM uses JOIN openings USING (account_id)
WHERE event_time BETWEEN opened_at AND opened_at + INTERVAL 72 HOURS
