WITH transactions AS (
    SELECT DISTINCT ON (transaction_id) * EXCLUDE (arrived_at, partition_no, msg_offset)
    FROM ${transaction_messages}
    WHERE transaction_id IS NOT NULL
    ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC
),
accounts AS (
    SELECT DISTINCT ON (account_id) * EXCLUDE (arrived_at, partition_no, msg_offset)
    FROM ${account_messages}
    ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC
),
customers AS (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (arrived_at, partition_no, msg_offset)
    FROM ${customer_messages}
    ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC
),
joined AS ${denormalized_rows}
SELECT * FROM ${flagged_rows:joined}
