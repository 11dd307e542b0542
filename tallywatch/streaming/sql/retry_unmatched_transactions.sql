WITH transactions AS (
    FROM ${transaction_messages}
    ANTI JOIN (FROM bank_accounts JOIN bank_customers USING (customer_id)) USING (account_id)
),
accounts AS (
    SELECT DISTINCT ON (account_id) * EXCLUDE (arrived_at, partition_no, msg_offset)
    FROM (FROM bank_accounts UNION ALL BY NAME FROM ${account_messages})
    ORDER BY arrived_at DESC NULLS LAST, partition_no DESC, msg_offset DESC
),
customers AS (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (arrived_at, partition_no, msg_offset)
    FROM (FROM bank_customers UNION ALL BY NAME FROM ${customer_messages})
    ORDER BY arrived_at DESC NULLS LAST, partition_no DESC, msg_offset DESC
)
SELECT
    partition_no, msg_offset,
    transaction_id, timestamp, amount, transaction_type, merchant, location, is_foreign,
    is_high_risk_country, opening_balance, closing_balance, account_id, account_type_txn,
    account_type_acct, account_number, balance, created_at_acct, customer_id, name, email, phone,
    address, dob, created_at_cust, is_fraud, fraud_reasons
FROM ${denormalized_rows}
