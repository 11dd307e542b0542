WITH marked AS (
    SELECT
        *, closing_balance < 1000 AS is_low,
        row_number() OVER bookings AS place, lead(event_time) OVER bookings AS next_time
    FROM ${valid_transactions}
    WHERE NOT isnan(closing_balance)
    WINDOW bookings AS (PARTITION BY account_id ORDER BY event_time, transaction_id)
),
lows AS (
    SELECT *, place - row_number() OVER (PARTITION BY account_id ORDER BY place) AS episode
    FROM marked
    WHERE is_low
)
SELECT
    first(transaction_id ORDER BY place) AS first_transaction_id, account_id,
    min(event_time) AS started_at, count(*) AS transactions,
    min(closing_balance) AS lowest_balance, last(next_time ORDER BY place) AS recovered_at
FROM lows
GROUP BY account_id, episode
