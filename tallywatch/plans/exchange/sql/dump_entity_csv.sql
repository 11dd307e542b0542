WITH stacked AS (
    SELECT 'customer' AS entity, * FROM bank_customers
    UNION ALL BY NAME SELECT 'account' AS entity, * FROM bank_accounts
    UNION ALL BY NAME SELECT 'transaction' AS entity, * FROM bank_transactions
)
SELECT
    entity, nullif(customer_id, '') AS customer_id, nullif(name, '') AS name,
    nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(address, '') AS address,
    nullif(dob, '') AS dob, nullif(created_at, '') AS created_at,
    nullif(account_number, '') AS account_number, balance,
    nullif(transaction_id, '') AS transaction_id, nullif(account_id, '') AS account_id,
    nullif(account_type, '') AS account_type, nullif(timestamp, '') AS timestamp, amount,
    nullif(transaction_type, '') AS transaction_type, nullif(merchant, '') AS merchant,
    nullif(location, '') AS location, is_foreign, is_high_risk_country, opening_balance,
    closing_balance, is_fraud, nullif(fraud_reasons, '') AS fraud_reasons
FROM stacked
