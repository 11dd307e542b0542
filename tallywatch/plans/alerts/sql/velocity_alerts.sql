SELECT
    transaction_id, account_id, event_time,
    count(*) OVER recent AS recent_count,
    (sum(cents) OVER recent)::DOUBLE AS recent_amount
FROM ${valid_transactions}
WINDOW recent AS (
    PARTITION BY account_id ORDER BY event_time
    RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND CURRENT ROW
)
QUALIFY recent_count >= 5
