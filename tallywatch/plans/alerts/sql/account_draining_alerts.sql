WITH withdrawals AS (
    SELECT transaction_id, account_id, ${cents:amount} AS taken, ${cents:opening_balance} AS held
    FROM ${distinct_transactions}
    WHERE transaction_type = 'withdrawal'
)
SELECT
    transaction_id, account_id, taken::DOUBLE / held::DOUBLE AS drained_share,
    (held - taken)::DOUBLE AS remaining
FROM withdrawals
WHERE taken > 0 AND held > 0 AND 10 * taken >= 9 * held
