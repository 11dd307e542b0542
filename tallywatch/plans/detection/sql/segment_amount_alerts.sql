SELECT
    transaction_id, account_type, transaction_type, amount,
    quantile_cont(amount, 0.95) OVER (PARTITION BY account_type, transaction_type) AS threshold
FROM ${valid_transactions}
QUALIFY amount > threshold
