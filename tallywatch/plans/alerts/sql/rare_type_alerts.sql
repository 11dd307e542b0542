SELECT
    transaction_id, account_type, transaction_type,
    count(*) OVER (PARTITION BY account_type, transaction_type) AS type_count,
    type_count / count(*) OVER (PARTITION BY account_type) AS type_share
FROM ${distinct_transactions}
WHERE account_type IS NOT NULL AND transaction_type IS NOT NULL
QUALIFY type_share < 0.02
