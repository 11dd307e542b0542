SELECT
    arrived_at, partition_no, msg_offset,
    body ->> 'account_id' AS account_id,
    body ->> 'customer_id' AS customer_id,
    body ->> 'account_type' AS account_type,
    body ->> 'account_number' AS account_number,
    body ->> 'created_at' AS created_at,
    ${json_number:balance} AS balance
FROM ${message_bodies}
WHERE topic = 'accounts_topic'
