SELECT
    arrived_at, partition_no, msg_offset,
    body ->> 'transaction_id' AS transaction_id,
    body ->> 'account_id' AS account_id,
    body ->> 'account_type' AS account_type,
    body ->> 'timestamp' AS timestamp,
    ${json_number:amount} AS amount,
    body ->> 'transaction_type' AS transaction_type,
    body ->> 'merchant' AS merchant,
    body ->> 'location' AS location,
    ${json_flag:is_foreign} AS is_foreign,
    ${json_flag:is_high_risk_country} AS is_high_risk_country,
    ${json_number:opening_balance} AS opening_balance,
    ${json_number:closing_balance} AS closing_balance,
    ${json_flag:is_fraud} AS is_fraud,
    body ->> 'fraud_reasons' AS fraud_reasons
FROM ${message_bodies}
WHERE topic = 'transactions_topic'
