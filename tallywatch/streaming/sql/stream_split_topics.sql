SELECT 'customers_topic' AS topic, customer_id, name, email FROM ${customer_messages}
UNION ALL BY NAME
SELECT 'accounts_topic' AS topic, account_id, customer_id, balance FROM ${account_messages}
UNION ALL BY NAME
SELECT 'transactions_topic' AS topic, transaction_id, account_id, amount, timestamp
FROM ${transaction_messages}
