WITH limited AS (
    SELECT *, account_type_txn AS account_type, ${amount_threshold:$1} AS threshold FROM $1
)
SELECT
    transaction_id, timestamp, amount, transaction_type, merchant, location, is_foreign,
    is_high_risk_country, opening_balance, closing_balance, account_id, account_type_txn,
    account_type_acct, account_number, balance, created_at_acct, customer_id, name, email, phone,
    address, dob, created_at_cust, is_fraud, fraud_reasons, reason
FROM ${standard_rules:limited}
WHERE is_flagged
