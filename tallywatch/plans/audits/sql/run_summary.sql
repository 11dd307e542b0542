WITH counts AS (
    SELECT
        'bank_customers' AS table_name, count(*) AS row_count, count(customer_id) AS ids,
        count(DISTINCT customer_id) AS distinct_ids, NULL::BIGINT AS fraud_rows
    FROM bank_customers
    UNION ALL
    SELECT 'bank_accounts', count(*), count(account_id), count(DISTINCT account_id), NULL
    FROM bank_accounts
    UNION ALL
    SELECT
        'bank_transactions', count(*), count(transaction_id), count(DISTINCT transaction_id),
        count(*) FILTER (is_fraud)
    FROM bank_transactions
)
SELECT
    table_name, row_count, row_count - ids AS null_id_rows, distinct_ids,
    ids - distinct_ids AS repeated_rows, fraud_rows
FROM counts
