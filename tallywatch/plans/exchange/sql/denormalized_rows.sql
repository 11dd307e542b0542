SELECT
    t.* RENAME (account_type AS account_type_txn),
    a.account_type AS account_type_acct, a.account_number, a.balance,
    a.created_at AS created_at_acct,
    c.* RENAME (created_at AS created_at_cust)
FROM transactions t
JOIN accounts a ON a.account_id = t.account_id
JOIN customers c ON c.customer_id = a.customer_id
