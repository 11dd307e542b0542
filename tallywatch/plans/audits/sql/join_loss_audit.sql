SELECT
    transaction_id,
    CASE
        WHEN t.account_id IS NULL THEN 'no_account_id'
        WHEN a.account_id IS NULL THEN 'unknown_account'
        WHEN a.customer_id IS NULL THEN 'no_customer_id'
        ELSE 'unknown_customer'
    END AS cause,
    t.account_id, a.customer_id, amount
FROM ${distinct_transactions} t
LEFT JOIN ${distinct_accounts} a ON a.account_id = t.account_id
LEFT JOIN ${distinct_customers} c ON c.customer_id = a.customer_id
WHERE c.customer_id IS NULL
