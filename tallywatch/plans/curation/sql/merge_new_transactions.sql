WITH landed AS ${distinct_transactions}
SELECT *, 'landed' AS origin FROM landed
UNION ALL
SELECT * EXCLUDE (arrived_at, partition_no, msg_offset), 'topic'
FROM ${transaction_messages}
WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM landed)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY arrived_at, partition_no, msg_offset
) = 1
