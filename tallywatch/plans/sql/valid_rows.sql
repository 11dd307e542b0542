SELECT
    *,
    ${parse_time:timestamp} AS event_time,
    ${cents:amount} AS cents,
    coalesce(transaction_type IN ('deposit', 'payment'), false) AS is_inflow
FROM $1
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL
    AND event_time IS NOT NULL AND ${is_money:amount}
