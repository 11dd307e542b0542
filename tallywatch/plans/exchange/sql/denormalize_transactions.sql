WITH transactions AS (FROM bank_transactions),
accounts AS (FROM bank_accounts),
customers AS (FROM bank_customers)
SELECT
    transaction_id, timestamp, amount, transaction_type, merchant, location, is_foreign,
    is_high_risk_country, opening_balance, closing_balance, account_id, account_type_txn,
    account_type_acct, account_number, balance, created_at_acct, customer_id, name, email, phone,
    address, dob, created_at_cust, is_fraud, fraud_reasons
FROM ${denormalized_rows}
