SELECT
    transaction_id, account_id, lag(transaction_id) OVER bookings AS previous_id,
    lag(location) OVER bookings AS from_location, location AS to_location,
    date_diff('microsecond', lag(event_time) OVER bookings, event_time) / 1e6 AS gap_seconds
FROM ${valid_transactions}
WHERE is_foreign IS NOT NULL AND trim(location, ' ') <> ''
WINDOW bookings AS (PARTITION BY account_id ORDER BY event_time, transaction_id)
QUALIFY is_foreign <> lag(is_foreign) OVER bookings AND gap_seconds <= 3600
