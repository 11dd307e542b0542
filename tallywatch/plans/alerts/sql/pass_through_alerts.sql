WITH valid AS ${valid_transactions}
SELECT
    d.transaction_id AS deposit_id, d.account_id, o.transaction_id AS outflow_id,
    d.cents::DOUBLE AS deposit_amount, o.cents::DOUBLE AS outflow_amount,
    date_diff('microsecond', d.event_time, o.event_time) / 1e6 AS gap_seconds
FROM valid d
JOIN valid o ON o.account_id = d.account_id AND o.event_time > d.event_time
    AND o.event_time <= d.event_time + INTERVAL 24 HOURS
WHERE d.transaction_type = 'deposit' AND d.cents >= 1000
    AND o.transaction_type IN ('withdrawal', 'transfer')
QUALIFY row_number() OVER (PARTITION BY deposit_id ORDER BY o.event_time, outflow_id) = 1
    AND 10 * o.cents >= 9 * d.cents AND o.cents <= d.cents
