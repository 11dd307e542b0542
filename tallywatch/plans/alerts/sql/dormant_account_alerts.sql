SELECT
    transaction_id, account_id, event_time AS woke_at,
    date_diff('microsecond', lag(event_time) OVER bookings, event_time) // 86400000000
        AS quiet_days,
    (sum(CASE WHEN is_inflow THEN 0 ELSE cents END) OVER two_days)::DOUBLE AS outflow
FROM ${valid_transactions}
WINDOW bookings AS (PARTITION BY account_id ORDER BY event_time, transaction_id),
two_days AS (
    PARTITION BY account_id ORDER BY event_time
    RANGE BETWEEN CURRENT ROW AND INTERVAL 48 HOURS FOLLOWING
)
QUALIFY quiet_days >= 60 AND outflow >= 1000
