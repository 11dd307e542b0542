SELECT
    transaction_id, account_id, lag(transaction_id) OVER bookings AS previous_id,
    (
        CASE WHEN is_inflow THEN ${cents:closing_balance} ELSE ${cents:opening_balance} END
            - lag(${cents:closing_balance}) OVER bookings
    )::DOUBLE AS difference
FROM ${valid_transactions}
WHERE ${is_money:opening_balance} AND ${is_money:closing_balance}
WINDOW bookings AS (PARTITION BY account_id ORDER BY event_time, transaction_id)
QUALIFY difference <> 0
