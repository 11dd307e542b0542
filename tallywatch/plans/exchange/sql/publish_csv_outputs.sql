SELECT
    'customers' AS output_name, count(*) AS row_count,
    count(DISTINCT nullif(customer_id, '')) AS distinct_ids
FROM bank_customers
UNION ALL
SELECT 'accounts', count(*), count(DISTINCT nullif(account_id, '')) FROM bank_accounts
UNION ALL
SELECT 'transactions', count(*), count(DISTINCT nullif(transaction_id, '')) FROM bank_transactions
UNION ALL
SELECT 'denormalized', count(*), count(DISTINCT nullif(transaction_id, ''))
FROM ${denormalize_transactions}
UNION ALL
SELECT 'flagged', count(*), count(DISTINCT nullif(transaction_id, ''))
FROM ${flag_landed_transactions}
