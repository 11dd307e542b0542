SELECT
    count(*) AS amount_count,
    quantile_cont(amount, 0.95) AS threshold,
    count(*) FILTER (amount > ${amount_threshold:bank_transactions}) AS above_count
FROM bank_transactions
WHERE NOT isnan(amount)
