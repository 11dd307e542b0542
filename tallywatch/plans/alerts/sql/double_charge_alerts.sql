SELECT
    transaction_id, account_id, lag(transaction_id) OVER charges AS previous_id, amount,
    date_diff('microsecond', lag(event_time) OVER charges, event_time) / 1e6 AS gap_seconds
FROM ${valid_transactions}
WHERE transaction_type = 'purchase' AND ${match_name:merchant} IS NOT NULL
WINDOW charges AS (
    PARTITION BY account_id, cents, ${match_name:merchant} ORDER BY event_time, transaction_id
)
QUALIFY gap_seconds <= 300
